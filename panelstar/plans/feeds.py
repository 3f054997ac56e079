"""Cleaning of the seven landed indicator feeds.

Each ``clean_*`` operator takes the raw feed as a DataFrame and returns the
cleaned feed; each job of the same name without the prefix reads the feed
from a source folder.  Cleaning never de-duplicates: repeated input lines
stay, and the panel merge later shows them as multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.levels import conflict_level
from panelstar.functions.text import to_number
from panelstar.sources.tables import read_source

GDP_MEASURE = "ny_gdp_pcap_pp_kd"
EDUCATION_MEASURE = "harmonized_test_scores"
LIFE_MEASURE = "life_expectancy_0__sex_total__age_0"
CONFLICT_COUNTS = (
    "number_deaths_civilians__conflict_type_all",
    "number_deaths_unknown__conflict_type_all",
    "number_deaths_combatants__conflict_type_all",
)
RELIGION_KEYS = ("year", "state")

# Totals selected from the detailed mortality feed.
MORTALITY_ALL_SEXES = "All"
MORTALITY_ALL_AGES = "Age_all"


def _keep_numeric(df: DataFrame, raw: str, name: str, keep: list[str]) -> DataFrame:
    value = to_number(F.col(raw))
    return df.select(*keep, value.alias(name)).filter(F.col(name).isNotNull())


def clean_gdp(gdp_feed: DataFrame) -> DataFrame:
    """Rows whose GDP-per-head text is a number, with that number as a double."""
    return _keep_numeric(gdp_feed, GDP_MEASURE, "gdp_per_capita", ["entity", "code", "year"])


def clean_life_expectancy(feed: DataFrame) -> DataFrame:
    """Rows whose life-expectancy text is a number; aggregates stay."""
    return _keep_numeric(feed, LIFE_MEASURE, "life_expectancy", ["entity", "code", "year"])


def min_max_scale(
    df: DataFrame, column: str, name: str, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """Rescale ``column`` linearly so its minimum maps to ``low`` and maximum to ``high``.

    Minimum and maximum over the whole DataFrame are scalar subqueries,
    which Spark merges into one partial aggregate and inlines as constants.
    A constant column gives NULL.
    """
    lo = df.select(F.min(column)).scalar()
    hi = df.select(F.max(column)).scalar()
    scaled = F.lit(low) + F.try_divide(F.col(column) - lo, hi - lo) * F.lit(high - low)
    return df.withColumn(name, F.when(hi != lo, scaled))


def clean_education(feed: DataFrame) -> DataFrame:
    """Numeric test scores rescaled to a 0–100 education index over all kept rows."""
    kept = _keep_numeric(feed, EDUCATION_MEASURE, "_score", ["entity", "code", "year"])
    return min_max_scale(kept, "_score", "education_index").drop("_score")


def clean_mortality(feed: DataFrame) -> DataFrame:
    """The all-sexes, all-ages death rate of each area and year.

    Sex and age group are matched exactly.  NULL rates and repeated keys stay.
    """
    return feed.filter(
        (F.col("sex") == MORTALITY_ALL_SEXES) & (F.col("age_group_code") == MORTALITY_ALL_AGES)
    ).select(
        F.col("country_name").alias("entity"),
        "year",
        F.col("death_rate_per_100000").cast("double").alias("mortality_rate"),
    )


def clean_physicians(feed: DataFrame) -> DataFrame:
    """Numeric physician densities keyed by entity and year, in the feed's unit."""
    return feed.select(
        F.col("location").alias("entity"),
        F.col("period").alias("year"),
        to_number(F.col("value")).alias("physician_density"),
    ).filter(F.col("physician_density").isNotNull())


def classify_conflict(feed: DataFrame) -> DataFrame:
    """Total deaths of each area-year (NULL if any count is) and the conflict level."""
    total = F.col(CONFLICT_COUNTS[0]) + F.col(CONFLICT_COUNTS[1]) + F.col(CONFLICT_COUNTS[2])
    return feed.select(
        "entity",
        "code",
        "year",
        total.cast("double").alias("total_deaths"),
    ).withColumn("conflict_level", conflict_level(F.col("total_deaths")))


def religion_cells(religion_feed: DataFrame, religion_classes: DataFrame) -> DataFrame:
    """The wide religion feed as one row per input row and listed category.

    Every column other than year and state is a candidate; the lookup decides
    which are categories.  The lookup is first restricted to the feed's
    columns, so the broadcast side can never exceed the number of columns.
    Cells that are not numbers count 0 adherents.
    """
    categories = [c for c in religion_feed.columns if c not in RELIGION_KEYS]
    wide = religion_feed.select(
        *RELIGION_KEYS, *[F.col(f"`{c}`").cast("string").alias(c) for c in categories]
    )
    long = wide.unpivot(list(RELIGION_KEYS), categories, "religion", "_raw")
    lookup = religion_classes.filter(F.col("religion").isin(*categories)).select(
        "religion", "religion_class", "ordinal"
    )
    return long.join(F.broadcast(lookup), "religion").select(
        *RELIGION_KEYS,
        "religion",
        "religion_class",
        "ordinal",
        F.coalesce(to_number(F.col("_raw")), F.lit(0.0)).alias("adherents"),
    )


def _dominant(religion_feed: DataFrame, religion_classes: DataFrame) -> DataFrame:
    """``year, state`` and ``_w``, the listed category with most adherents, ties to the first listed.

    Each input row is first reduced to its own winner, so the aggregate sees one candidate a row.
    Every cell is read once: a category's candidate is built right from its own column.
    """
    categories = [c for c in religion_feed.columns if c not in RELIGION_KEYS]
    # One entry per feed column, NULL for those that the lookup does not list.
    entry = F.struct((-F.col("ordinal")).alias("order"), "religion", "religion_class")
    listed = religion_classes.agg(F.array(*[F.max(F.when(F.col("religion") == c, entry)) for c in categories])).scalar()

    def candidate(position: int, category: str) -> Column:
        found = F.get("_listed", F.lit(position))
        adherents = F.coalesce(to_number(F.col(f"`{category}`").cast("string")), F.lit(0.0))
        fields = (found[x].alias(x) for x in ("order", "religion", "religion_class"))
        return F.when(found.isNotNull(), F.struct(adherents.alias("adherents"), *fields))

    candidates = F.array(*[candidate(i, c) for i, c in enumerate(categories)])
    rows = religion_feed.filter(F.col("state").isNotNull()).withColumn("_listed", listed)
    winners = rows.select(*RELIGION_KEYS, F.array_max(candidates).alias("_w"))
    # Filtered after the aggregate, as a filter before it would work out every winner twice.
    return winners.groupBy(*RELIGION_KEYS).agg(F.max("_w").alias("_w")).filter("_w IS NOT NULL")


def dominant_by_area_year(religion_feed: DataFrame, religion_classes: DataFrame) -> DataFrame:
    """The category with most adherents for each (year, exact state) of the feed.

    A partial aggregate per task keeps one candidate per key before the
    shuffle, so a heavily repeated state costs no more than a rare one.
    """
    return _dominant(religion_feed, religion_classes).select(
        *RELIGION_KEYS,
        F.col("_w.religion").alias("dominant_religion"),
        F.col("_w.religion_class").alias("religion_class"),
        F.col("_w.adherents").alias("adherents"),
    )


def unpivot_religion(religion_feed: DataFrame, religion_classes: DataFrame) -> DataFrame:
    """Long religion rows, each carrying its area-year's dominant religion."""
    cells = religion_cells(religion_feed, religion_classes)
    dominant = _dominant(religion_feed, religion_classes).select(
        *RELIGION_KEYS, F.col("_w.religion").alias("dominant_religion")
    )
    return cells.join(dominant, list(RELIGION_KEYS), "left").select(
        "year", "state", "religion", "religion_class", "adherents", "dominant_religion"
    )


# Jobs over a folder of source tables.


def gdp_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned GDP-per-head feed."""
    return clean_gdp(read_source(spark, source_dir, "gdp_feed"))


def education_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned test scores as a 0–100 education index."""
    return clean_education(read_source(spark, source_dir, "education_feed"))


def life_expectancy_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned life-expectancy feed."""
    return clean_life_expectancy(read_source(spark, source_dir, "life_expectancy_feed"))


def mortality_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-sexes, all-ages death rates."""
    return clean_mortality(read_source(spark, source_dir, "mortality_feed"))


def physicians_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned physician densities."""
    return clean_physicians(read_source(spark, source_dir, "physicians_feed"))


def conflict_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conflict deaths and level per area-year."""
    return classify_conflict(read_source(spark, source_dir, "conflict_feed"))


def religion_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Religion feed in long form with the dominant religion attached."""
    return unpivot_religion(
        read_source(spark, source_dir, "religion_feed"),
        read_source(spark, source_dir, "religion_classes"),
    )


def dominant_religion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant religion per (year, state)."""
    return dominant_by_area_year(
        read_source(spark, source_dir, "religion_feed"),
        read_source(spark, source_dir, "religion_classes"),
    )


# Reference SQL (DuckDB) stating what the feed jobs return; tests compare them.

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END"


GDP_CLEAN_SQL = f"""
SELECT entity, code, year, {_num_sql('ny_gdp_pcap_pp_kd')} AS gdp_per_capita
FROM gdp_feed WHERE {_num_sql('ny_gdp_pcap_pp_kd')} IS NOT NULL
"""

LIFE_EXPECTANCY_CLEAN_SQL = f"""
SELECT entity, code, year, {_num_sql('life_expectancy_0__sex_total__age_0')} AS life_expectancy
FROM life_expectancy_feed
WHERE {_num_sql('life_expectancy_0__sex_total__age_0')} IS NOT NULL
"""

EDUCATION_CLEAN_SQL = f"""
WITH k AS (
  SELECT entity, code, year, {_num_sql('harmonized_test_scores')} AS s FROM education_feed
), kept AS (SELECT * FROM k WHERE s IS NOT NULL),
b AS (SELECT min(s) AS lo, max(s) AS hi FROM kept)
SELECT entity, code, year,
       CASE WHEN hi <> lo THEN (s - lo) / (hi - lo) * 100 END AS education_index
FROM kept, b
"""

MORTALITY_CLEAN_SQL = """
SELECT country_name AS entity, year, CAST(death_rate_per_100000 AS DOUBLE) AS mortality_rate
FROM mortality_feed WHERE sex = 'All' AND age_group_code = 'Age_all'
"""

PHYSICIANS_CLEAN_SQL = f"""
SELECT location AS entity, period AS year, {_num_sql('value')} AS physician_density
FROM physicians_feed WHERE {_num_sql('value')} IS NOT NULL
"""

CONFLICT_LEVELS_SQL = """
WITH t AS (
  SELECT entity, code, year,
         CAST(number_deaths_civilians__conflict_type_all + number_deaths_unknown__conflict_type_all
              + number_deaths_combatants__conflict_type_all AS DOUBLE) AS total_deaths
  FROM conflict_feed
)
SELECT entity, code, year, total_deaths,
       CASE WHEN total_deaths < 100 THEN 'Baixo' WHEN total_deaths < 1000 THEN 'Médio'
            ELSE 'Alto' END AS conflict_level
FROM t
"""

_RELIGION_CELLS_SQL = f"""
cells AS (
  SELECT u.year, u.state, u.religion, c.religion_class, c.ordinal,
         coalesce({_num_sql('u.raw')}, 0.0) AS adherents
  FROM (FROM religion_feed UNPIVOT INCLUDE NULLS
        (raw FOR religion IN (COLUMNS(* EXCLUDE (year, state))))) u
  JOIN religion_classes c ON c.religion = u.religion
),
ranked AS (
  SELECT year, state, religion, religion_class, adherents,
         row_number() OVER (PARTITION BY year, state ORDER BY adherents DESC, ordinal) AS rn
  FROM cells WHERE state IS NOT NULL
)
"""

DOMINANT_RELIGION_SQL = f"""
WITH {_RELIGION_CELLS_SQL}
SELECT year, state, religion AS dominant_religion, religion_class, adherents
FROM ranked WHERE rn = 1
"""

RELIGION_LONG_SQL = f"""
WITH {_RELIGION_CELLS_SQL}
SELECT c.year, c.state, c.religion, c.religion_class, c.adherents,
       r.religion AS dominant_religion
FROM cells c LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r
  ON c.year = r.year AND c.state = r.state
"""
