"""A row for every area and calendar year, and what can be read from it about incomes.

Until 2015 the history lists every fifth year only, while most feeds are yearly. Here the years in
between get a population at constant growth, so no yearly indicator is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.operators.ordering import running_sum
from panelstar.plans import scrape
from panelstar.plans.star import UNKNOWN_CONTINENT, CleanFeeds, clean_feeds
from panelstar.sources.tables import read_source


def listed_populations(history: DataFrame) -> DataFrame:
    """``entity, year, population`` of the listed years, the largest of repeated figures."""
    usable = history.where("year IS NOT NULL AND population > 0")
    return usable.groupBy(norm_name(F.col("country")).alias("entity"), "year").agg(
        F.max("population").alias("population")
    )


def yearly_populations(listed: DataFrame) -> DataFrame:
    """Every calendar year from an area's first listed one to its last; ``listed`` marks those."""
    following = F.lead(F.struct("year", "population")).over(Window.partitionBy("entity").orderBy("year"))
    steps = listed.select("entity", F.col("year").alias("first"), F.col("population").alias("old"), following.alias("next"))
    years = F.sequence("first", F.coalesce(F.col("next.year") - 1, "first"))
    laid_out = steps.select("*", F.explode(years).alias("year"))
    passed = (F.col("year") - F.col("first")) / (F.col("next.year") - F.col("first"))
    between = F.col("old") * F.pow(F.col("next.population") / F.col("old"), passed)
    is_listed = F.col("year") == F.col("first")
    population = F.when(is_listed, F.col("old").cast("double")).otherwise(between)
    return laid_out.select("entity", "year", is_listed.alias("listed"), population.alias("population"))


def finite(value: Column) -> Column:
    """The value, or NULL if it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def build_annual_panel(history: DataFrame, feeds: CleanFeeds) -> DataFrame:
    """One row per area and calendar year with the feeds' mean values of exactly that year.

    All feeds go through one aggregate, which adds up each task's rows of an area and year before
    they are shuffled. So repeated feed rows, however many, never multiply rows.
    """
    measured = {
        "gdp_per_capita": (feeds.gdp, "gdp_per_capita"),
        "education_index": (feeds.education, "education_index"),
        "life_expectancy": (feeds.life_expectancy, "life_expectancy"),
        "mortality_rate": (feeds.mortality, "mortality_rate"),
        "physician_density": (feeds.physicians, "physician_density"),
        "conflict_deaths": (feeds.conflict, "total_deaths"),
    }
    entity = norm_name(F.col("entity")).alias("entity")
    parts = [df.select(entity, "year", finite(F.col(c)).alias(name)) for name, (df, c) in measured.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = rows.groupBy("entity", "year").agg(*[F.avg(name).alias(name) for name in measured])
    return yearly_populations(listed_populations(history)).join(values, ["entity", "year"], "left").select(
        "entity", "year", "listed", "population", *measured
    )


def inequality_trend(panel: DataFrame, area_continents: DataFrame) -> DataFrame:
    """How unequal incomes are over the people of the world in each year.

    Everyone counts with their area's GDP per head. The Gini index needs the share of people with
    less than an area's income. That is a running sum in order of income, so areas are never paired.
    """
    rows = panel.where("gdp_per_capita > 0").select(
        "entity", "year", "population", F.col("gdp_per_capita").alias("gdp")
    )
    rows = rows.join(area_continents.select("entity", "continent"), "entity", "left").fillna(
        UNKNOWN_CONTINENT, "continent"
    )
    poorer = running_sum(rows, "year", ["gdp", "entity"], "population", "up_to")
    # One row per year.
    world = poorer.groupBy("year").agg(
        F.sum("population").alias("people"),
        (F.sum(F.col("population") * F.col("gdp")) / F.sum("population")).alias("mean_gdp"),
    )
    share = F.col("population") / F.col("people")
    income = F.col("gdp") / F.col("mean_gdp")
    below_less_above = (2 * F.col("up_to") - F.col("population")) / F.col("people") - 1
    continents = (
        poorer.join(F.broadcast(world), "year")
        .groupBy("year", "mean_gdp", "continent")
        .agg(
            F.count("*").alias("areas"),
            F.sum(share * income * below_less_above).alias("gini"),
            F.sum(share * income * F.log(income)).alias("theil"),
            F.sum(share).alias("share"),
            F.sum(share * income).alias("income_share"),
        )
    )
    between = F.col("income_share") * F.log(F.col("income_share") / F.col("share"))
    years = continents.groupBy("year", "mean_gdp").agg(
        F.sum("areas").alias("areas"),
        F.sum("gini").alias("gini"),
        F.sum("theil").alias("theil"),
        F.sum(between).alias("theil_between"),
    )

    def index(value: Column) -> Column:
        # Equal incomes may give a tiny negative sum.
        return F.when(F.col("areas") > 1, F.round(F.greatest(value, F.lit(0.0)), 9) + 0.0).otherwise(0.0)

    return years.select(
        "year",
        "areas",
        "mean_gdp",
        index(F.col("gini")).alias("gini"),
        index(F.col("theil")).alias("theil"),
        index(F.least("theil_between", "theil")).alias("theil_between"),
    )


def annual_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every area and calendar year between its first and last listed ones."""
    return build_annual_panel(scrape.stored_history(spark, source_dir)[0], clean_feeds(spark, source_dir))


def global_inequality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income inequality of the world's people by year."""
    return inequality_trend(annual_panel(spark, source_dir), read_source(spark, source_dir, "area_continents"))
