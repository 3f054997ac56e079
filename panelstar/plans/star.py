"""The warehouse star: indicator panel, dimensions and fact.

The panel is the scraped population history with the seven cleaned feeds
left-joined on (entity, year).  All seven joins share that key, so once the
history side is hash-partitioned on it, only the feeds are shuffled for the
later joins (small feeds are broadcast by adaptive execution at run time),
and each join is written so that adaptive execution can split a hot feed key.
Dimensions derive from the history; surrogate ids are dense and ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.levels import CONFLICT_LOW, decade
from panelstar.functions.text import norm_name
from panelstar.operators.joins import left_join_chain_splittable
from panelstar.operators.ordering import ordered_ids
from panelstar.plans import feeds as fd
from panelstar.plans import scrape
from panelstar.session import cut_lineage, tables_per_snapshot
from panelstar.sources.tables import read_source

UNKNOWN_RELIGION = "nao_informado"
UNKNOWN_RELIGION_CLASS = "Não Informado"
UNKNOWN_CONTINENT = "desconhecido"

PANEL_COLUMNS = (
    "entity",
    "year",
    "population",
    "urban_population",
    "rural_population",
    "growth_rate",
    "gdp_per_capita",
    "education_index",
    "life_expectancy",
    "mortality_rate",
    "physician_density",
    "conflict_level",
    "dominant_religion",
)

FACT_COLUMNS = (
    "time_id",
    "location_id",
    "religion_id",
    "conflict_level",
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

# Declared warehouse types; text limits are checked before loading.
DIM_TIME_DDL = "time_id INT, year INT, decade INT"
DIM_LOCATION_DDL = "location_id INT, entity VARCHAR(200), continent VARCHAR(200)"
DIM_RELIGION_DDL = "religion_id INT, religion VARCHAR(200), religion_class VARCHAR(200)"
FACT_DDL = (
    "time_id INT, location_id INT, religion_id INT, conflict_level VARCHAR(50), "
    "population BIGINT, urban_population BIGINT, rural_population BIGINT, "
    "growth_rate DOUBLE, life_expectancy DOUBLE, mortality_rate DOUBLE, "
    "gdp_per_capita DOUBLE, education_index DOUBLE, physician_density DOUBLE"
)
TABLE_DDL = {
    "dim_time": DIM_TIME_DDL,
    "dim_location": DIM_LOCATION_DDL,
    "dim_religion": DIM_RELIGION_DDL,
    "fact": FACT_DDL,
}
STAR_TABLES = ("dim_time", "dim_location", "dim_religion", "fact")


@dataclass(frozen=True)
class CleanFeeds:
    """The seven cleaned feeds, as their cleaning jobs return them."""

    gdp: DataFrame
    education: DataFrame
    life_expectancy: DataFrame
    mortality: DataFrame
    physicians: DataFrame
    conflict: DataFrame
    religion: DataFrame  # dominant religion per (year, state)


@dataclass(frozen=True)
class Star:
    """The four warehouse tables."""

    dim_time: DataFrame
    dim_location: DataFrame
    dim_religion: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_time": self.dim_time,
            "dim_location": self.dim_location,
            "dim_religion": self.dim_religion,
            "fact": self.fact,
        }


# The landed feeds and the category lookup the cleaned feeds derive from.
FEED_SOURCES = (
    "gdp_feed",
    "education_feed",
    "life_expectancy_feed",
    "mortality_feed",
    "physicians_feed",
    "conflict_feed",
    "religion_feed",
    "religion_classes",
)


def clean_feeds_lazily(spark: SparkSession, source_dir: str) -> CleanFeeds:
    """Read and clean all seven feeds as lazy plans."""
    return CleanFeeds(
        gdp=fd.gdp_clean(spark, source_dir),
        education=fd.education_clean(spark, source_dir),
        life_expectancy=fd.life_expectancy_clean(spark, source_dir),
        mortality=fd.mortality_clean(spark, source_dir),
        physicians=fd.physicians_clean(spark, source_dir),
        conflict=fd.conflict_levels(spark, source_dir),
        religion=fd.dominant_religion(spark, source_dir),
    )


def clean_feeds(spark: SparkSession, source_dir: str) -> CleanFeeds:
    """The seven cleaned feeds of the current landed files, cleaned once per snapshot.

    The panel, the star and the coverage, unmatched-name and duplicate-key
    checks all join the same cleaned feeds, so they are stored with
    ``tables_per_snapshot`` instead of being cleaned again for each job.
    """
    tables = tables_per_snapshot(
        spark, source_dir, FEED_SOURCES, "feeds", lambda: clean_feeds_lazily(spark, source_dir).__dict__
    )
    return CleanFeeds(**tables)


def conform_history(history: DataFrame) -> DataFrame:
    """History rows with a year, keyed by the conformed name; missing figures are 0."""
    return history.filter(F.col("year").isNotNull()).select(
        norm_name(F.col("country")).alias("entity"),
        "year",
        F.coalesce("population", F.lit(0)).cast("bigint").alias("population"),
        F.coalesce("urban_population", F.lit(0)).cast("bigint").alias("urban_population"),
        F.coalesce("rural_population", F.lit(0)).cast("bigint").alias("rural_population"),
        F.coalesce("growth_rate", F.lit(0.0)).cast("double").alias("growth_rate"),
    )


def _keyed(feed: DataFrame, name_col: str, measure: str) -> DataFrame:
    return feed.select(
        norm_name(F.col(name_col)).alias("entity"),
        "year",
        F.coalesce(F.col(measure), F.lit(0.0)).alias(measure),
    )


def feed_keyed_tables(feeds: CleanFeeds) -> dict[str, DataFrame]:
    """Each cleaned feed keyed by (conformed name, year) with its measure column."""
    return {
        "gdp": _keyed(feeds.gdp, "entity", "gdp_per_capita"),
        "education": _keyed(feeds.education, "entity", "education_index"),
        "life_expectancy": _keyed(feeds.life_expectancy, "entity", "life_expectancy"),
        "mortality": _keyed(feeds.mortality, "entity", "mortality_rate"),
        "physicians": _keyed(feeds.physicians, "entity", "physician_density"),
        "conflict": feeds.conflict.select(
            norm_name(F.col("entity")).alias("entity"), "year", "conflict_level"
        ),
        "religion": feeds.religion.select(
            "year", norm_name(F.col("state")).alias("entity"), "dominant_religion"
        )
        .distinct()
        .select("entity", "year", "dominant_religion"),
    }


def merge_panel(history: DataFrame, feeds: CleanFeeds) -> DataFrame:
    """The wide area-by-year panel: history left-joined with every feed.

    Repeated feed keys multiply rows; no match leaves the measure NULL, the
    conflict level low and the religion unknown.
    """
    return merge_conformed(conform_history(history), feeds)


def merge_conformed(panel: DataFrame, feeds: CleanFeeds) -> DataFrame:
    """``merge_panel`` for a history already passed through ``conform_history``.

    The conformed keys are never NULL, and a left join keeps the key set, so
    the feeds are joined with ``left_join_chain_splittable`` against the
    history's own keys: a feed key repeated on a large share of the feed's
    rows is then spread over several tasks instead of one.
    """
    panel = left_join_chain_splittable(panel, list(feed_keyed_tables(feeds).values()), ["entity", "year"])
    panel = panel.withColumn(
        "conflict_level", F.coalesce(F.col("conflict_level"), F.lit(CONFLICT_LOW))
    ).withColumn(
        "dominant_religion", F.coalesce(F.col("dominant_religion"), F.lit(UNKNOWN_RELIGION))
    )
    return panel.select(*PANEL_COLUMNS)


def build_dim_time(panel: DataFrame) -> DataFrame:
    """One row per distinct year of ``panel``, ids ascending with the year."""
    years = panel.select("year").distinct()
    return ordered_ids(years, ["year"], "time_id").select(
        "time_id", "year", decade(F.col("year")).alias("decade")
    )


def build_dim_location(panel: DataFrame, area_continents: DataFrame) -> DataFrame:
    """One row per distinct conformed entity with its continent; ids in name order.

    The lookup key is matched exactly, neither trimmed nor case-folded.
    """
    entities = panel.select("entity").distinct()
    lookup = area_continents.select("entity", "continent")
    located = entities.join(lookup, "entity", "left").select(
        "entity", F.coalesce("continent", F.lit(UNKNOWN_CONTINENT)).alias("continent")
    )
    return ordered_ids(located, ["entity"], "location_id").select(
        "location_id", "entity", "continent"
    )


def build_dim_religion(religion_classes: DataFrame) -> DataFrame:
    """Every listed category in listing order, then the unknown member."""
    listed = ordered_ids(
        religion_classes.select("religion", "religion_class", "ordinal"),
        ["ordinal", "religion"],
        "religion_id",
    ).select("religion_id", "religion", "religion_class")
    next_id = listed.select(F.coalesce(F.max("religion_id"), F.lit(0)) + 1).scalar()
    unknown = listed.sparkSession.range(1).select(
        next_id.cast("int").alias("religion_id"),
        F.lit(UNKNOWN_RELIGION).alias("religion"),
        F.lit(UNKNOWN_RELIGION_CLASS).alias("religion_class"),
    )
    return listed.unionByName(unknown)


def build_fact(
    panel: DataFrame, dim_time: DataFrame, dim_location: DataFrame, dim_religion: DataFrame
) -> DataFrame:
    """One fact row per panel row with surrogate keys resolved."""
    unknown_id = dim_religion.filter(F.col("religion") == UNKNOWN_RELIGION).select(
        F.min("religion_id")
    ).scalar()
    fact = (
        panel.join(dim_time.select("year", "time_id"), "year", "left")
        .join(dim_location.select("entity", "location_id"), "entity", "left")
        .join(
            dim_religion.select(
                F.col("religion").alias("dominant_religion"), "religion_id"
            ),
            "dominant_religion",
            "left",
        )
        .withColumn("religion_id", F.coalesce(F.col("religion_id"), unknown_id))
    )
    return fact.select(*FACT_COLUMNS)


def assemble_star(
    history: DataFrame,
    feeds: CleanFeeds,
    religion_classes: DataFrame,
    area_continents: DataFrame,
    materialize: bool = False,
) -> Star:
    """Dimensions and fact from the history and cleaned feeds.

    Dimensions come from the conformed history, whose keys are exactly the
    panel's because every merge is a left join; the feeds are not read for
    them.  With ``materialize`` the fact is written to the checkpoint folder,
    so later reports read it instead of repeating the merge.  Dimensions are
    cheap to recompute from the history, and their ids are global ranks, so
    every recomputation gives the same ids.
    """
    conformed = conform_history(history)
    panel = merge_conformed(conformed, feeds)
    dim_time = build_dim_time(conformed)
    dim_location = build_dim_location(conformed, area_continents)
    dim_religion = build_dim_religion(religion_classes)
    fact = build_fact(panel, dim_time, dim_location, dim_religion)
    return Star(dim_time, dim_location, dim_religion, cut_lineage(fact) if materialize else fact)


# Every source table the star is built from.
STAR_SOURCES = (
    "scraped_pages",
    "gdp_feed",
    "education_feed",
    "life_expectancy_feed",
    "mortality_feed",
    "physicians_feed",
    "conflict_feed",
    "religion_feed",
    "religion_classes",
    "area_continents",
)


def build_star_from_sources(spark: SparkSession, source_dir: str, materialize: bool = True) -> Star:
    """Build the whole star from crawled pages, landed feeds and lookups.

    The extracted history is the one stored for the current crawl log
    (``scrape.stored_history``), so pages are not parsed again here.
    """
    return assemble_star(
        scrape.stored_history(spark, source_dir)[0],
        clean_feeds(spark, source_dir),
        read_source(spark, source_dir, "religion_classes"),
        read_source(spark, source_dir, "area_continents"),
        materialize=materialize,
    )


def star_from_sources(spark: SparkSession, source_dir: str) -> Star:
    """The star of the current source files, built once per source snapshot.

    Reports, profiles, checks and loads all start from the same star, so
    its four tables are stored with ``tables_per_snapshot`` and every later
    call over unchanged sources reads them instead of merging again.
    """
    tables = tables_per_snapshot(
        spark,
        source_dir,
        STAR_SOURCES,
        "star",
        lambda: build_star_from_sources(spark, source_dir, materialize=False).tables(),
    )
    return Star(*(tables[t] for t in STAR_TABLES))


def indicator_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged area-by-year panel."""
    return merge_panel(scrape.stored_history(spark, source_dir)[0], clean_feeds(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension of the history years, as stored with the star."""
    return star_from_sources(spark, source_dir).dim_time


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of the conformed history names, as stored with the star."""
    return star_from_sources(spark, source_dir).dim_location


def dim_religion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Religion dimension of the category lookup."""
    return build_dim_religion(read_source(spark, source_dir, "religion_classes"))


DIM_RELIGION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal, religion) AS INTEGER) AS religion_id,
       religion, religion_class
FROM religion_classes
UNION ALL
SELECT CAST((SELECT count(*) FROM religion_classes) + 1 AS INTEGER), 'nao_informado', 'Não Informado'
"""
