"""Deaths compared with those that the years before let expect, to expose crises and breaks in reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.operators.ordering import keyed_tasks
from panelstar.plans.life_tables import SEXES
from panelstar.sources.tables import read_source

#: Weights of the deaths one to five years before, which extend their least-squares line to the year.
LINE = (0.8, 0.5, 0.2, -0.1, -0.4)


def excess_deaths(mortality_feed: DataFrame) -> DataFrame:
    """Actual and expected deaths per area, sex, age group and year.

    A series lies in one task, which averages the lines of a year as it reads them. Years without
    deaths in all five years before have no row.
    """
    number = F.col("number").cast("double")
    lines = (
        mortality_feed.where((number >= 0) & (number < float("inf")))
        .select(
            norm_name(F.col("country_name")).alias("entity"),
            F.initcap("sex").alias("sex"),
            "age_group_code",
            "year",
            number.alias("number"),
        )
        .where(F.col("sex").isin(*SEXES))
    )
    yearly = (
        keyed_tasks(lines, mortality_feed.count(), "entity", "sex", "age_group_code")
        .groupBy("entity", "sex", "age_group_code", "year")
        .agg(F.avg("number").alias("deaths"))
    )
    series = Window.partitionBy("entity", "sex", "age_group_code").orderBy("year")
    line = sum(weight * F.lag("deaths", back).over(series) for back, weight in enumerate(LINE, 1))
    # Years don't repeat, so the fifth row before is five years back only if none is missing.
    unbroken = F.lag("year", len(LINE)).over(series) == F.col("year") - len(LINE)
    compared = yearly.select(
        "*", F.greatest(F.round(line, 3), F.lit(0.0)).alias("expected_deaths"), unbroken.alias("unbroken")
    )
    excess = F.col("deaths") - F.col("expected_deaths")
    return compared.where("unbroken").select(
        *yearly.columns,
        "expected_deaths",
        excess.alias("excess_deaths"),
        F.try_divide(excess, "expected_deaths").alias("excess_ratio"),
    )


def excess_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excess deaths of every reported series."""
    return excess_deaths(read_source(spark, source_dir, "mortality_feed"))
