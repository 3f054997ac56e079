"""Population forecasts with a range, and forecasts from an earlier year to show how good they are.

An area goes on growing as fast as the line through the logarithms of its past populations. How far
such forecasts go wrong is measured on the past: the same rule is applied to each earlier listed year
and compared with the population at the origin. Nothing later than the origin is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.plans import scrape
from panelstar.plans.annual import listed_populations
from panelstar.session import cut_lineage

#: The forecasts of the past are compared with the years listed since, up to the second origin.
TESTED_FROM, ORIGIN = 2015, 2025
YEARS = (2030, 2035, 2040, 2045, 2050)
#: The share of populations that should lie below and above the range.
TAIL = 0.1
#: Yearly growth is never extended beyond this, nor is a range narrower without past forecasts.
MOST_GROWTH, UNTESTED = 0.1, 0.01


def with_growth(listed: DataFrame) -> DataFrame:
    """Adds ``growth``, the yearly growth up to each listed year; NULL in an area's first one."""
    past = Window.partitionBy("entity").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slope = F.when(F.count("*").over(past) > 1, F.regr_slope(F.log("population"), F.col("year")).over(past))
    limited = F.greatest(F.lit(-MOST_GROWTH), F.least(F.lit(MOST_GROWTH), slope))
    return listed.withColumn("growth", F.when(slope.isNotNull(), limited))


def past_errors(past: DataFrame, origin: int) -> Column:
    """An array with the usual errors of forecasts by their length in years: ``ahead, low, high``."""
    actual = past.where(F.col("year") == origin).select("entity", F.col("population").alias("actual"))
    ahead = origin - F.col("year")
    error = F.log(F.col("actual") / F.col("population")) - F.col("growth") * ahead
    tested = past.where((F.col("year") < origin) & F.col("growth").isNotNull()).join(actual, "entity")
    tails = F.percentile_approx(error, [TAIL, 1 - TAIL], 10_000)
    # One row per listed year.
    errors = tested.groupBy(ahead.alias("ahead")).agg(tails.alias("tails"))
    pair = F.struct("ahead", F.col("tails")[0].alias("low"), F.col("tails")[1].alias("high"))
    return errors.agg(F.sort_array(F.collect_list(pair))).scalar()


def forecast_from(listed: DataFrame, origin: int, targets: DataFrame) -> DataFrame:
    """Forecasts for ``targets`` (``entity, year, population``) of areas with two listed years by then."""
    past = listed.where(F.col("year") <= origin)
    base = past.groupBy("entity").agg(F.max(F.struct("year", "population", "growth")).alias("base"))
    rows = targets.join(base.where("base.growth IS NOT NULL"), "entity").withColumn("errors", past_errors(past, origin))
    ahead = F.col("year") - F.col("base.year")
    # The errors of forecasts at least as long, or else of the longest, stretched.
    enough = F.try_element_at(F.filter("errors", lambda x: x["ahead"] >= ahead), F.lit(1))
    longest = F.try_element_at(F.col("errors"), F.lit(-1))

    def off(side: str, untested: float) -> Column:
        return F.coalesce(enough[side], longest[side] * ahead / longest["ahead"], untested * ahead)

    forecast = F.col("base.population") * F.exp(F.col("base.growth") * ahead)
    return rows.select(
        "entity",
        F.lit(origin).alias("origin"),
        "year",
        "population",
        forecast.alias("forecast"),
        (forecast * F.exp(F.least(off("low", -UNTESTED), F.lit(0.0)))).alias("low"),
        (forecast * F.exp(F.greatest(off("high", UNTESTED), F.lit(0.0)))).alias("high"),
    )


def forecast_populations(history: DataFrame) -> DataFrame:
    """Forecasts from 2015 for the years listed since, and from 2025 up to 2050."""
    listed = cut_lineage(with_growth(listed_populations(history)))
    since = listed.where((F.col("year") > TESTED_FROM) & (F.col("year") <= ORIGIN))
    ahead = listed.select("entity").distinct().select("entity", F.explode(F.array(*map(F.lit, YEARS))).alias("year"))
    ahead = ahead.join(listed.select("entity", "year", "population"), ["entity", "year"], "left")
    tested = forecast_from(listed, TESTED_FROM, since.select("entity", "year", "population"))
    return tested.unionByName(forecast_from(listed, ORIGIN, ahead))


def population_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every area's population to 2050, and the test of the method from 2015."""
    return forecast_populations(scrape.stored_history(spark, source_dir)[0])
