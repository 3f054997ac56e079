"""Developments over time: continents by population, and areas around the start of a high conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.plans import scrape
from panelstar.plans.star import UNKNOWN_CONTINENT, clean_feeds
from panelstar.sources.tables import read_source

HIGH_DEATHS = 1000
#: Years on each side of an onset, and quiet years before one.
AROUND, QUIET = 5, 5


def continent_trend(history: DataFrame, area_continents: DataFrame) -> DataFrame:
    """One row per continent and year: its areas, population, shares and yearly growth.

    Growth compares like with like: only areas with a population in both years count. The year
    before is the last one that any continent has.
    """
    rows = history.where("year is not null and population is not null").select(
        "country", "year", "population", "urban_population", norm_name(F.col("country")).alias("entity")
    )
    rows = rows.join(area_continents.select("entity", "continent"), "entity", "left").fillna(
        UNKNOWN_CONTINENT, "continent"
    )
    # One row per listed year.
    years = rows.select("year").distinct()
    years = years.withColumn("previous_year", F.lag("year").over(Window.orderBy("year")))
    rows = rows.join(years, "year")
    before = rows.select("country", F.col("year").alias("previous_year"), F.col("population").alias("old"))
    both = rows.join(before, ["country", "previous_year"], "left")
    urban = F.col("urban_population").isNotNull()
    sums = both.groupBy("continent", "year", "previous_year").agg(
        F.count("*").alias("areas"),
        F.sum("population").alias("population"),
        F.sum("urban_population").alias("urban"),
        F.sum(F.when(urban, F.col("population"))).alias("urban_of"),
        F.sum(F.when(F.col("old").isNotNull(), F.col("population"))).alias("new"),
        F.sum("old").alias("old"),
    )
    world = sums.groupBy("year").agg(F.sum("population").alias("world"))
    growth = F.pow(F.col("new") / F.col("old"), 1 / (F.col("year") - F.col("previous_year"))) - 1
    return sums.join(world, "year").select(
        "continent",
        "year",
        "areas",
        "population",
        F.try_divide(F.col("population").cast("double"), F.col("world")).alias("share"),
        F.try_divide(F.col("urban").cast("double"), F.col("urban_of")).alias("urban_share"),
        "previous_year",
        F.when((F.col("new") > 0) & (F.col("old") > 0), growth).alias("annual_growth"),
    )


def continent_population_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return continent_trend(
        scrape.stored_history(spark, source_dir)[0], read_source(spark, source_dir, "area_continents")
    )


def conflict_onsets(conflict: DataFrame) -> DataFrame:
    """``entity, onset``: years of high conflict that follow ``QUIET`` years without one.

    The first years of the feed can't tell whether a conflict is new, so they hold no onset.
    """
    deaths = F.nanvl("total_deaths", F.lit(None).cast("double"))
    high = (
        conflict.groupBy(norm_name(F.col("entity")).alias("entity"), "year")
        .agg(F.max(deaths).alias("deaths"))
        .where(F.col("deaths") >= HIGH_DEATHS)
    )
    last = F.lag("year").over(Window.partitionBy("entity").orderBy("year"))
    first_year = conflict.select(F.min("year")).scalar()
    is_new = F.col("last").isNull() | (F.col("year") - F.col("last") > QUIET)
    onsets = high.withColumn("last", last).where(is_new & (F.col("year") >= first_year + QUIET))
    return onsets.select("entity", F.col("year").alias("onset"))


def around_onsets(history: DataFrame, conflict: DataFrame, gdp: DataFrame, life: DataFrame) -> DataFrame:
    """GDP per head and life expectancy from five years before to five years after an onset.

    Both are compared with the year before the onset, GDP as a ratio and life expectancy as a
    difference. Each row tells over how many onsets its mean is taken.
    """
    areas = history.select(norm_name(F.col("country")).alias("entity")).distinct()
    onsets = conflict_onsets(conflict).join(areas, "entity", "left_semi")
    offsets = F.sequence(F.lit(-AROUND), F.lit(AROUND))
    laid_out = onsets.select("entity", "onset", F.explode(offsets).alias("offset"))
    laid_out = laid_out.withColumn("year", F.col("onset") + F.col("offset"))
    for feed, measure in ((gdp, "gdp_per_capita"), (life, "life_expectancy")):
        keys = norm_name(F.col("entity")).alias("entity"), "year"
        laid_out = laid_out.join(feed.groupBy(*keys).agg(F.avg(measure).alias(measure)), ["entity", "year"], "left")
    onset = Window.partitionBy("entity", "onset")

    def before(measure: str):
        return F.max(F.when(F.col("offset") == -1, F.col(measure))).over(onset)

    compared = laid_out.select(
        "offset",
        F.when(before("gdp_per_capita") > 0, F.col("gdp_per_capita") / before("gdp_per_capita")).alias("gdp"),
        (F.col("life_expectancy") - before("life_expectancy")).alias("life"),
    )
    means = compared.groupBy("offset").agg(
        F.count("gdp").alias("gdp_onsets"),
        F.avg("gdp").alias("gdp_ratio"),
        F.count("life").alias("life_onsets"),
        F.avg("life").alias("life_change"),
    )
    every = history.sparkSession.range(-AROUND, AROUND + 1).select(F.col("id").cast("int").alias("offset"))
    return every.join(means, "offset", "left").fillna(0, ["gdp_onsets", "life_onsets"])


def conflict_onset_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = clean_feeds(spark, source_dir)
    history = scrape.stored_history(spark, source_dir)[0]
    return around_onsets(history, feeds.conflict, feeds.gdp, feeds.life_expectancy)
