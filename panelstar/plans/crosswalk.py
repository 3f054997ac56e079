"""Links feed names that match no area of the history to the right area through shared country codes.

Feeds spell some areas differently from the history, but give them the same code. Codes aren't
unique, so among several areas with a code the one with the most similar name is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name, trim_ws
from panelstar.plans import scrape
from panelstar.plans.names import SIMILAR, name_similarity, telling_trigrams, trigram_frequency
from panelstar.session import cut_lineage
from panelstar.sources.tables import read_source

#: The columns with an area's name and code in each feed.
NAMED = {
    "gdp_feed": ("entity", "code"),
    "education_feed": ("entity", "code"),
    "life_expectancy_feed": ("entity", "code"),
    "mortality_feed": ("country_name", "country_code"),
    "physicians_feed": ("location", "location_code"),
    "conflict_feed": ("entity", "code"),
    "religion_feed": ("state", None),
}


def coded_names(feeds: dict[str, DataFrame]) -> DataFrame:
    """``name, code, feeds, feed_rows``: every name with its most frequent code.

    Rows are counted per task before they are shuffled, so a name that fills a feed costs no more.
    """
    parts = []
    for feed, (name, code) in NAMED.items():
        value = F.upper(trim_ws(F.col(code))) if code else F.lit(None).cast("string")
        columns = norm_name(F.col(name)).alias("name"), F.nullif(value, F.lit("")).alias("code")
        parts.append(feeds[feed].select(F.lit(feed).alias("feed"), *columns))
    rows = reduce(DataFrame.unionByName, parts)
    per_feed = rows.groupBy("name", "code", "feed").agg(F.count("*").alias("n"))
    per_code = per_feed.groupBy("name", "code").agg(F.sum("n").alias("n"), F.collect_set("feed").alias("feeds"))
    # The least of these pairs is the most frequent code, the first in order among equals.
    rank = F.when(F.col("code").isNotNull(), F.struct((-F.col("n")).alias("n"), "code"))
    return per_code.groupBy("name").agg(
        F.min(rank)["code"].alias("code"),
        F.size(F.array_distinct(F.flatten(F.collect_list("feeds")))).cast("bigint").alias("feeds"),
        F.sum("n").alias("feed_rows"),
    )


def link_by_code(names: DataFrame, areas: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The area meant by each coded name that is none itself.

    The only area with a name's code is taken, however different its name. Of several, names are
    compared by trigrams only with areas that share a telling one.
    """
    coded = cut_lineage(names.where("code IS NOT NULL"))
    known = coded.join(areas, "name", "left_semi").select("code", F.col("name").alias("area"))
    per_code = known.groupBy("code").agg(F.count("*").alias("candidates"), F.min("area").alias("only"))
    lost = cut_lineage(coded.join(areas, "name", "left_anti").join(per_code, "code"))
    single = lost.where("candidates = 1").withColumn("area", F.col("only"))
    single = single.withColumn("similarity", name_similarity(F.col("name"), F.col("area")))

    several = lost.where("candidates > 1")
    shared = known.join(several.select("code").distinct(), "code", "left_semi").withColumnRenamed("area", "name")
    frequency = cut_lineage(trigram_frequency(several.select("name").unionByName(shared.select("name"))))
    left = telling_trigrams(several.select("name"), frequency, similar).join(several.select("name", "code"), "name")
    right = telling_trigrams(shared.select("name"), frequency, similar).join(shared, "name")
    right = right.select("code", "gram", F.col("name").alias("area"))
    pairs = left.join(right, ["code", "gram"]).select("name", "area").distinct()
    best = Window.partitionBy("name").orderBy(F.desc("similarity"), "area")
    chosen = (
        pairs.withColumn("similarity", name_similarity(F.col("name"), F.col("area")))
        .where(F.col("similarity") >= similar)
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
    )
    columns = F.col("name").alias("entity"), "code", "area", "similarity", "candidates", "feeds", "feed_rows"
    return single.select(*columns).unionByName(several.join(chosen, "name").select(*columns))


def area_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas of the history for the feeds' other spellings."""
    history = scrape.stored_history(spark, source_dir)[0]
    areas = history.select(norm_name(F.col("country")).alias("name")).distinct()
    return link_by_code(coded_names({x: read_source(spark, source_dir, x) for x in NAMED}), areas)
