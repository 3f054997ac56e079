"""Profiling jobs over the warehouse star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.operators import profiling as pf
from panelstar.operators.profiling import to_long
from panelstar.plans.star import Star, star_from_sources

# Numeric fact columns, keys included, in declared order.
FACT_NUMERIC = (
    "time_id",
    "location_id",
    "religion_id",
    "population",
    "urban_population",
    "rural_population",
    "growth_rate",
    "life_expectancy",
    "mortality_rate",
    "gdp_per_capita",
    "education_index",
    "physician_density",
)
# The nine measures compared pairwise.
FACT_MEASURES = (
    "population",
    "urban_population",
    "rural_population",
    "growth_rate",
    "life_expectancy",
    "mortality_rate",
    "gdp_per_capita",
    "education_index",
    "physician_density",
)
HISTOGRAM_BINS = {"year": 20, "population": 30, "growth_rate": 20}
DENSITY_BINS = {"population": 30, "growth_rate": 20}
OUTLIER_KEYS = ("time_id", "location_id", "religion_id", "conflict_level")


def describe_star_fact(star: Star) -> DataFrame:
    return pf.describe(star.fact, pf.numeric_columns(star.fact))


def describe_star_time(star: Star) -> DataFrame:
    return pf.describe(star.dim_time, pf.numeric_columns(star.dim_time))


def star_null_profile(star: Star) -> DataFrame:
    return pf.null_profile(star.tables())


def star_value_counts(star: Star) -> DataFrame:
    return pf.value_counts(
        {
            "continent": (star.dim_location, "continent"),
            "religion_class": (star.dim_religion, "religion_class"),
            "conflict_level": (star.fact, "conflict_level"),
        }
    )


def _subjects(star: Star, names: dict[str, int]) -> DataFrame:
    parts = []
    if "year" in names:
        parts.append(star.dim_time.select(F.lit("year").alias("subject"), F.col("year").cast("double").alias("value")))
    for c in ("population", "growth_rate"):
        if c in names:
            parts.append(star.fact.select(F.lit(c).alias("subject"), F.col(c).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_histograms(star: Star) -> DataFrame:
    return pf.histogram(_subjects(star, HISTOGRAM_BINS), HISTOGRAM_BINS)


def star_density_curves(star: Star) -> DataFrame:
    return pf.gaussian_density(_subjects(star, DENSITY_BINS), DENSITY_BINS)


def star_box_stats(star: Star) -> DataFrame:
    return pf.box_stats(to_long(star.fact, FACT_NUMERIC), ["column_name"])


def star_growth_box_by_conflict(star: Star) -> DataFrame:
    fact = star.fact
    rows = fact.groupBy("conflict_level").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    stats = pf.box_stats(
        fact.select("conflict_level", F.col("growth_rate").cast("double").alias("value")),
        ["conflict_level"],
    )
    # One row per level, so this ordering window is small.
    order = Window.orderBy(F.desc("rows"), F.asc("conflict_level"))
    return rows.join(stats, "conflict_level", "left").select(
        "conflict_level",
        F.row_number().over(order).cast("int").alias("position"),
        "rows",
        *pf.BOX_COLUMNS,
    )


def star_box_outliers(star: Star) -> DataFrame:
    long = to_long(star.fact, FACT_NUMERIC, keep=OUTLIER_KEYS)
    stats = pf.box_stats(long, ["column_name"])
    return pf.outlier_rows(long, stats, ["column_name"]).select(
        "column_name", "value", *OUTLIER_KEYS
    )


def star_correlations(star: Star) -> DataFrame:
    return pf.correlation_matrix(star.fact, FACT_MEASURES)


def star_approx_quartiles(star: Star) -> DataFrame:
    return pf.approx_quartiles(star.fact, FACT_NUMERIC)


def describe_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_star_fact(star_from_sources(spark, source_dir))


def describe_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_star_time(star_from_sources(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_null_profile(star_from_sources(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_value_counts(star_from_sources(spark, source_dir))


def histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_histograms(star_from_sources(spark, source_dir))


def density_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_density_curves(star_from_sources(spark, source_dir))


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_box_stats(star_from_sources(spark, source_dir))


def growth_box_by_conflict(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_growth_box_by_conflict(star_from_sources(spark, source_dir))


def box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_box_outliers(star_from_sources(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_correlations(star_from_sources(spark, source_dir))


def approx_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_approx_quartiles(star_from_sources(spark, source_dir))
