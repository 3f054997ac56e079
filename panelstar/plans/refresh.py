"""Storing, validating, loading and exporting the warehouse star.

``store_star`` writes the four tables as Parquet with their declared types
(a full refresh).  ``load_warehouse`` recreates the four catalog tables with
declared column types, loads the dimensions, and loads the fact only when
the key and column checks find nothing.  ``export_star_csv`` writes analyst
CSV copies.  ``refresh_all`` runs the whole chain from crawl log and feeds
to the loaded warehouse and its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.operators.checks import column_violations, duplicate_keys, orphan_keys
from panelstar.plans import reports as rp
from panelstar.plans import scrape
from panelstar.plans.star import (
    STAR_TABLES,
    TABLE_DDL,
    Star,
    star_from_sources,
)
from panelstar.session import database, output_root
from panelstar.sources.csv import read_feed_csv, write_csv_with_bom

PRIMARY_KEYS = {
    "dim_time": ("time_id",),
    "dim_location": ("location_id",),
    "dim_religion": ("religion_id",),
    "fact": ("time_id", "location_id", "religion_id", "conflict_level"),
}


def _ddl_columns(ddl: str) -> list[tuple[str, str]]:
    cols = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(" ", 1)
        cols.append((name, dtype.strip()))
    return cols


def _spark_type(dtype: str) -> str:
    return "string" if dtype.upper().startswith("VARCHAR") else dtype.lower()


def plain_columns(table: str) -> str:
    """The columns of ``table`` as DDL, with texts of any length."""
    return ", ".join(f"{n} {_spark_type(t)}" for n, t in _ddl_columns(TABLE_DDL[table]))


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``table`` in declared order, cast to their declared types."""
    return df.select(
        *[F.col(n).cast(_spark_type(t)).alias(n) for n, t in _ddl_columns(TABLE_DDL[table])]
    )


# ---------------------------------------------------------------- checks


def primary_key_report(star: Star) -> DataFrame:
    out = None
    for table, df in star.tables().items():
        part = duplicate_keys(df, table, PRIMARY_KEYS[table])
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_report(star: Star) -> DataFrame:
    return orphan_keys(
        star.fact,
        {
            "time_id": (star.dim_time, "time_id"),
            "location_id": (star.dim_location, "location_id"),
            "religion_id": (star.dim_religion, "religion_id"),
        },
    )


def column_report(star: Star) -> DataFrame:
    return (
        column_violations(
            star.fact,
            "fact",
            not_null=("time_id", "location_id", "religion_id", "conflict_level"),
            max_length={"conflict_level": 50},
        )
        .unionByName(
            column_violations(
                star.dim_location, "dim_location", max_length={"entity": 200, "continent": 200}
            )
        )
        .unionByName(
            column_violations(
                star.dim_religion,
                "dim_religion",
                max_length={"religion": 200, "religion_class": 200},
            )
        )
    )


def fact_is_valid(star: Star) -> bool:
    """True when no check finds a problem in the fact."""
    pk = primary_key_report(star).filter(F.col("table_name") == "fact").limit(1).count()
    fk = foreign_key_report(star).filter((F.col("orphan_rows") > 0) | (F.col("null_rows") > 0)).count()
    cols = (
        column_report(star)
        .filter((F.col("table_name") == "fact") & ((F.col("null_rows") > 0) | (F.col("too_long_rows") > 0)))
        .count()
    )
    return pk == 0 and fk == 0 and cols == 0


# ---------------------------------------------------------------- storage


def store_star(spark: SparkSession, star: Star, root: str) -> Star:
    """Write the four tables under ``root`` with declared types, replacing old ones."""
    for table, df in star.tables().items():
        with_declared_types(df, table).write.mode("overwrite").parquet(f"{root}/{table}")
    return read_stored_star(spark, root)


def read_stored_star(spark: SparkSession, root: str) -> Star:
    return Star(*(spark.read.parquet(f"{root}/{t}") for t in STAR_TABLES))


def write_check_reports(star: Star, root: str) -> None:
    primary_key_report(star).write.mode("overwrite").parquet(f"{root}/check_primary_key")
    foreign_key_report(star).write.mode("overwrite").parquet(f"{root}/check_foreign_key")
    column_report(star).write.mode("overwrite").parquet(f"{root}/check_columns")


def build_and_store(spark: SparkSession, star: Star, root: str) -> Star:
    """Run the three checks, store their reports, then store the star."""
    write_check_reports(star, f"{root}/checks")
    return store_star(spark, star, f"{root}/star")


def replace_table(spark: SparkSession, db: str, table: str, ddl: str, rows: DataFrame) -> None:
    """Declare a catalog table anew over its folder in the database and replace its rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{table}`")
    spark.sql(f"CREATE TABLE `{db}`.`{table}` ({ddl}) USING parquet LOCATION '{root}/{table}'")
    rows.write.insertInto(f"`{db}`.`{table}`", overwrite=True)


def load_warehouse(spark: SparkSession, star: Star, db: str) -> DataFrame:
    """Full refresh of the catalog tables; the fact only when it passes the checks.

    Tables are declared anew with their column types (VARCHAR lengths
    included) over fixed folders, so a session whose catalog does not know
    them yet replaces their rows as well.  The dimensions are loaded first,
    then the fact; a refused fact leaves an empty table, not old rows.
    Returns ``table_name, rows_loaded``.
    """
    valid = fact_is_valid(star)
    for table in ("dim_time", "dim_location", "dim_religion", "fact"):
        rows = with_declared_types(star.tables()[table], table)
        if table == "fact" and not valid:
            rows = rows.where("false")
        replace_table(spark, db, table, TABLE_DDL[table], rows)
    counts = [(t, spark.table(f"`{db}`.`{t}`").count()) for t in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def export_star_csv(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """CSV copies of the four tables with header and byte-order mark.

    Each export is read back with its declared types to count the rows it
    holds.  Returns ``table_name, rows_written``.
    """
    counts = []
    for table, df in star.tables().items():
        path = f"{root}/{table}"
        write_csv_with_bom(with_declared_types(df, table), path)
        types = {n: _spark_type(t) for n, t in _ddl_columns(TABLE_DDL[table])}
        counts.append((table, read_feed_csv(spark, path, types, missing_tokens=()).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def register_star_views(star: Star) -> None:
    """Make the four tables queryable by SQL as fact, dim_time, dim_location, dim_religion."""
    for table, df in star.tables().items():
        df.createOrReplaceTempView(table)


# ---------------------------------------------------------------- jobs


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and store the star; return the stored fact."""
    star = star_from_sources(spark, source_dir)
    return build_and_store(spark, star, output_root(spark)).fact


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_report(star_from_sources(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_report(star_from_sources(spark, source_dir))


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_report(star_from_sources(spark, source_dir))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the built star into the catalog database as a full refresh."""
    return load_warehouse(spark, star_from_sources(spark, source_dir), database(spark))


def star_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the four tables as CSV under the output folder."""
    star = star_from_sources(spark, source_dir)
    return export_star_csv(spark, star, f"{output_root(spark)}/star_csv")


def star_sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star, expose the stored tables to SQL, and run the class report."""
    star = build_and_store(spark, star_from_sources(spark, source_dir), output_root(spark))
    register_star_views(star)
    return spark.sql(STAR_VIEW_CHECK_SQL)


def refresh_all(spark: SparkSession, source_dir: str, root: str, db: str) -> DataFrame:
    """The whole refresh: history, star, checks, warehouse load and five reports.

    Every step is a full refresh of deterministic inputs, so a rerun writes
    the same tables.  Returns ``table_name, rows`` for each table written.
    """
    hist, rejects = scrape.stored_history(spark, source_dir)
    for name, df in (("population_history", hist), ("history_rejects", rejects)):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    hist = spark.read.parquet(f"{root}/population_history")
    rejects = spark.read.parquet(f"{root}/history_rejects")
    star = star_from_sources(spark, source_dir)
    stored = build_and_store(spark, star, root)
    loaded = {r["table_name"]: r["rows_loaded"] for r in load_warehouse(spark, stored, db).collect()}
    counts = [("population_history", hist.count()), ("history_rejects", rejects.count())]
    counts += [(t, int(loaded[t])) for t in STAR_TABLES]
    for name, report in rp.REPORTS.items():
        path = f"{root}/reports/{name}"
        report(stored).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``refresh_all`` into the session's output folder and database."""
    return refresh_all(spark, source_dir, f"{output_root(spark)}/refresh", database(spark))


# Analysts' SQL over the registered star views (Spark SQL).
STAR_VIEW_CHECK_SQL = """
SELECT r.religion_class, AVG(f.gdp_per_capita) AS avg_gdp_per_capita,
       AVG(f.life_expectancy) AS avg_life_expectancy, AVG(f.mortality_rate) AS avg_mortality_rate
FROM fact f JOIN dim_religion r ON f.religion_id = r.religion_id
GROUP BY r.religion_class
"""
