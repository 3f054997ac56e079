"""Analytical reports over the warehouse star.

Each report aggregates the fact by its foreign keys first (a partial and a
final hash aggregate over the fact), then joins the reduced result to the
dimensions and combines sums and counts per report group.  The dimension
joins thus touch one row per key combination instead of one per fact row.
Means are sums over counts of the non-NULL values, as SQL ``AVG`` computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.levels import CONFLICT_ORDER
from panelstar.plans.star import Star, star_from_sources


def _partial(fact: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, expr in measures.items():
        aggs.append(F.sum(expr).alias(f"_s_{name}"))
        aggs.append(F.count(expr).alias(f"_n_{name}"))
    return fact.groupBy(*keys).agg(*aggs)


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(f"_s_{name}"), F.sum(f"_n_{name}")).alias(name)


def indicators_by_religion_class(star: Star) -> DataFrame:
    """Mean GDP per head, life expectancy and mortality per religion class."""
    measures = {
        "avg_gdp_per_capita": F.col("gdp_per_capita"),
        "avg_life_expectancy": F.col("life_expectancy"),
        "avg_mortality_rate": F.col("mortality_rate"),
    }
    part = _partial(star.fact, ["religion_id"], measures)
    joined = part.join(star.dim_religion.select("religion_id", "religion_class"), "religion_id")
    return joined.groupBy("religion_class").agg(*[_mean(m) for m in measures])


def urbanization_by_year_class(star: Star) -> DataFrame:
    """100 x mean urban share per (year, religion class), over rows with population."""
    share = F.when(
        F.col("population") != 0,
        F.col("urban_population").cast("double") / F.col("population").cast("double"),
    )
    part = _partial(star.fact, ["time_id", "religion_id"], {"share": share})
    joined = part.join(star.dim_time.select("time_id", "year"), "time_id").join(
        star.dim_religion.select("religion_id", "religion_class"), "religion_id"
    )
    return (
        joined.groupBy("year", "religion_class")
        .agg((F.try_divide(F.sum("_s_share"), F.sum("_n_share")) * 100).alias("urban_rate"))
        .orderBy("year", "religion_class")
    )


def conflict_level_impact(star: Star, levels: Sequence[str] = CONFLICT_ORDER) -> DataFrame:
    """Mean population and urban population (millions) and GDP per head by level.

    Exactly one row per listed level, in the listed order; a level without
    fact rows has NULL means and other level values are ignored.
    """
    spark = star.fact.sparkSession
    order = spark.createDataFrame(
        [(lv, i + 1) for i, lv in enumerate(levels)], "conflict_level string, position int"
    )
    agg = star.fact.groupBy("conflict_level").agg(
        F.avg(F.col("population") / F.lit(1_000_000.0)).alias("avg_population_millions"),
        F.avg(F.col("urban_population") / F.lit(1_000_000.0)).alias("avg_urban_population_millions"),
        F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
    )
    return (
        order.join(agg, "conflict_level", "left")
        .select(
            "conflict_level",
            "position",
            "avg_population_millions",
            "avg_urban_population_millions",
            "avg_gdp_per_capita",
        )
        .orderBy("position")
    )


def mortality_by_class_continent(star: Star) -> DataFrame:
    """Mean mortality rate per (religion class, continent)."""
    part = _partial(
        star.fact, ["religion_id", "location_id"], {"avg_mortality_rate": F.col("mortality_rate")}
    )
    joined = part.join(
        star.dim_religion.select("religion_id", "religion_class"), "religion_id"
    ).join(star.dim_location.select("location_id", "continent"), "location_id")
    return joined.groupBy("religion_class", "continent").agg(_mean("avg_mortality_rate"))


def wealth_health_bubbles(star: Star, low: float = 100.0, high: float = 2000.0) -> DataFrame:
    """The religion-class indicators with mean mortality mapped to a marker size."""
    base = indicators_by_religion_class(star)
    lo = base.select(F.min("avg_mortality_rate")).scalar()
    hi = base.select(F.max("avg_mortality_rate")).scalar()
    m = F.col("avg_mortality_rate")
    size = F.when(m.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(low)).otherwise(
        F.lit(low) + (m - lo) / (hi - lo) * F.lit(high - low)
    )
    return base.withColumn("bubble_size", size)


def indicators_by_continent_and_decade(star: Star) -> DataFrame:
    """Fact rows and mean indicators per (continent, decade)."""
    measures = {
        "avg_gdp_per_capita": F.col("gdp_per_capita"),
        "avg_life_expectancy": F.col("life_expectancy"),
        "avg_mortality_rate": F.col("mortality_rate"),
        "avg_physician_density": F.col("physician_density"),
        "avg_education_index": F.col("education_index"),
    }
    part = _partial(star.fact, ["time_id", "location_id"], measures)
    joined = part.join(star.dim_time.select("time_id", "decade"), "time_id").join(
        star.dim_location.select("location_id", "continent"), "location_id"
    )
    return joined.groupBy("continent", "decade").agg(
        F.sum("_rows").cast("bigint").alias("fact_rows"), *[_mean(m) for m in measures]
    )


REPORTS = {
    "indicators_by_religion": indicators_by_religion_class,
    "urbanization_trend": urbanization_by_year_class,
    "conflict_impact": conflict_level_impact,
    "mortality_by_region": mortality_by_class_continent,
    "wealth_health": wealth_health_bubbles,
}


def indicators_by_religion(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators_by_religion_class(star_from_sources(spark, source_dir))


def urbanization_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return urbanization_by_year_class(star_from_sources(spark, source_dir))


def conflict_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflict_level_impact(star_from_sources(spark, source_dir))


def mortality_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return mortality_by_class_continent(star_from_sources(spark, source_dir))


def wealth_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return wealth_health_bubbles(star_from_sources(spark, source_dir))


def indicators_by_continent_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators_by_continent_and_decade(star_from_sources(spark, source_dir))


# Reference SQL over the stored star (tables fact, dim_time, dim_location,
# dim_religion); it states what each report returns.

INDICATORS_BY_RELIGION_SQL = """
SELECT r.religion_class, AVG(f.gdp_per_capita) AS avg_gdp_per_capita,
       AVG(f.life_expectancy) AS avg_life_expectancy, AVG(f.mortality_rate) AS avg_mortality_rate
FROM fact f JOIN dim_religion r ON f.religion_id = r.religion_id
GROUP BY r.religion_class
"""

URBANIZATION_TREND_SQL = """
SELECT t.year, r.religion_class,
       AVG(CASE WHEN f.population <> 0
                THEN CAST(f.urban_population AS DOUBLE) / CAST(f.population AS DOUBLE) END) * 100
         AS urban_rate
FROM fact f JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_religion r ON f.religion_id = r.religion_id
GROUP BY t.year, r.religion_class
ORDER BY t.year, r.religion_class
"""

CONFLICT_IMPACT_SQL = """
WITH levels(conflict_level, position) AS (VALUES ('Baixo', 1), ('Médio', 2), ('Alto', 3)),
agg AS (
  SELECT conflict_level, AVG(population / 1000000.0) AS avg_population_millions,
         AVG(urban_population / 1000000.0) AS avg_urban_population_millions,
         AVG(gdp_per_capita) AS avg_gdp_per_capita
  FROM fact GROUP BY conflict_level
)
SELECT l.conflict_level, l.position, a.avg_population_millions,
       a.avg_urban_population_millions, a.avg_gdp_per_capita
FROM levels l LEFT JOIN agg a ON a.conflict_level = l.conflict_level
ORDER BY l.position
"""

MORTALITY_BY_REGION_SQL = """
SELECT r.religion_class, l.continent, AVG(f.mortality_rate) AS avg_mortality_rate
FROM fact f JOIN dim_religion r ON f.religion_id = r.religion_id
JOIN dim_location l ON f.location_id = l.location_id
GROUP BY r.religion_class, l.continent
"""

WEALTH_HEALTH_SQL = f"""
WITH q AS ({INDICATORS_BY_RELIGION_SQL}),
b AS (SELECT MIN(avg_mortality_rate) AS lo, MAX(avg_mortality_rate) AS hi FROM q)
SELECT q.*, CASE WHEN q.avg_mortality_rate IS NULL THEN NULL
                 WHEN b.hi = b.lo THEN 100.0
                 ELSE 100 + (q.avg_mortality_rate - b.lo) / (b.hi - b.lo) * 1900 END AS bubble_size
FROM q, b
"""

INDICATORS_BY_CONTINENT_DECADE_SQL = """
SELECT l.continent, t.decade, COUNT(*) AS fact_rows,
       AVG(f.gdp_per_capita) AS avg_gdp_per_capita, AVG(f.life_expectancy) AS avg_life_expectancy,
       AVG(f.mortality_rate) AS avg_mortality_rate,
       AVG(f.physician_density) AS avg_physician_density,
       AVG(f.education_index) AS avg_education_index
FROM fact f JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_location l ON f.location_id = l.location_id
GROUP BY l.continent, t.decade
"""
