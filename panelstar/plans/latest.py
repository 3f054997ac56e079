"""The latest indicators known for each area and year.

Most feeds lack the exact years that the history lists, so a merge on equal years leaves most
indicators empty. Here every area-year gets each feed's latest value up to that year, with the year
that the value is from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.operators.asof import latest_known
from panelstar.plans import scrape
from panelstar.plans.star import CleanFeeds, clean_feeds
from panelstar.sources.tables import read_source

#: Measure, and the column that tells which year it is from.
YEAR_COLUMNS = {
    "gdp_per_capita": "gdp_year",
    "education_index": "education_year",
    "life_expectancy": "life_expectancy_year",
    "mortality_rate": "mortality_year",
    "physician_density": "physicians_year",
    "dominant_religion": "religion_year",
}


def yearly_values(history: DataFrame, feeds: CleanFeeds, religion_classes: DataFrame) -> DataFrame:
    """One row per area and year of the history or a feed, with the feeds' values of that year.

    Repeated feed rows are averaged; of several religions the first listed counts. ``listed`` marks
    the years of the history. All feeds go through one aggregate, which adds up each task's rows of
    an area and year before they are shuffled.
    """
    measured = {
        "gdp_per_capita": feeds.gdp,
        "education_index": feeds.education,
        "life_expectancy": feeds.life_expectancy,
        "mortality_rate": feeds.mortality,
        "physician_density": feeds.physicians,
    }
    entity = norm_name(F.col("entity")).alias("entity")
    parts = [x.where(F.col(m).isNotNull()).select(entity, "year", m) for m, x in measured.items()]
    order = religion_classes.select(F.col("religion").alias("dominant_religion"), "ordinal")
    religion = F.struct(F.coalesce("ordinal", F.lit(2**31 - 1)).alias("ordinal"), "dominant_religion")
    parts.append(
        feeds.religion.where("dominant_religion is not null")
        .join(order, "dominant_religion", "left")
        .select(norm_name(F.col("state")).alias("entity"), "year", religion.alias("religion"))
    )
    listed = history.where("year is not null").select(norm_name(F.col("country")).alias("entity"), "year")
    parts.append(listed.withColumn("listed", F.lit(True)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("entity", "year").agg(
        *[F.avg(m).alias(m) for m in measured],
        F.min("religion")["dominant_religion"].alias("dominant_religion"),
        F.max("listed").alias("listed"),
    )


def latest_indicators(history: DataFrame, feeds: CleanFeeds, religion_classes: DataFrame) -> DataFrame:
    """One row per area and year of the history, with the latest values known by then."""
    values = yearly_values(history, feeds, religion_classes)
    known = latest_known(values, "entity", "year", list(YEAR_COLUMNS)).where("listed")
    columns = [x for m, year in YEAR_COLUMNS.items() for x in (F.col(m), F.col(f"{m}_at").alias(year))]
    return known.select("entity", "year", *columns)


def latest_known_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_indicators(
        scrape.stored_history(spark, source_dir)[0],
        clean_feeds(spark, source_dir),
        read_source(spark, source_dir, "religion_classes"),
    )
