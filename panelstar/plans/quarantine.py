"""A warehouse load that keeps the clear facts and sets the others aside.

Feeds repeat area-years, so a fact nearly always holds rows that contradict each other. Instead of
refusing the whole fact, the load leaves out just those rows and stores them in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.plans.refresh import PRIMARY_KEYS, replace_table, with_declared_types
from panelstar.plans.star import FACT_COLUMNS, FACT_DDL, TABLE_DDL, Star, star_from_sources
from panelstar.session import cut_lineage, database

QUARANTINE = "fact_quarantine"
#: Rows may be here because a text is too long, so its length isn't declared.
QUARANTINE_DDL = FACT_DDL.replace("VARCHAR(50)", "STRING")
MAX_LEVEL_LENGTH = 50


def marked_facts(star: Star) -> DataFrame:
    """The distinct fact rows, with ``clear`` telling whether a row can be loaded.

    A row is not clear if another one has its primary key, if a key column is null or in no
    dimension, or if its conflict level is too long. Nulls are equal to each other.
    """
    keys = PRIMARY_KEYS["fact"]
    rows = star.fact.select(*FACT_COLUMNS).distinct()
    # Counted per task first, so a key with very many rows is no burden to one of them.
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    marked = rows.join(repeated.withColumn("_repeated", F.lit(True)), same, "left").drop(*[f"_{k}" for k in keys])
    clear = F.col("_repeated").isNull() & (F.length("conflict_level") <= MAX_LEVEL_LENGTH)
    dimensions = {"time_id": star.dim_time, "location_id": star.dim_location, "religion_id": star.dim_religion}
    for key, dimension in dimensions.items():
        known = dimension.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))
        marked = marked.join(known, key, "left")
        clear = clear & F.col(f"_known_{key}").isNotNull()
    return marked.select(*FACT_COLUMNS, F.coalesce(clear, F.lit(False)).alias("clear"))


def load_clear_facts(spark: SparkSession, star: Star, db: str) -> DataFrame:
    """Full refresh of the catalog tables and of the quarantine; returns the loaded fact.

    The dimensions are loaded first. The clear and the quarantined rows are together exactly the
    distinct fact rows.
    """
    marked = cut_lineage(marked_facts(star))
    for table in ("dim_time", "dim_location", "dim_religion"):
        replace_table(spark, db, table, TABLE_DDL[table], with_declared_types(star.tables()[table], table))
    replace_table(spark, db, "fact", FACT_DDL, with_declared_types(marked.where("clear"), "fact"))
    replace_table(spark, db, QUARANTINE, QUARANTINE_DDL, marked.where("not clear").drop("clear"))
    return spark.table(f"`{db}`.fact")


def fact_load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the built star, with contradicting facts set aside."""
    return load_clear_facts(spark, star_from_sources(spark, source_dir), database(spark))
