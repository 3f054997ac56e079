"""Session-level helpers: where to keep intermediate and stored tables."""

from __future__ import annotations

import atexit
import contextlib
import functools
import hashlib
import uuid
from collections.abc import Callable, Sequence
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from panelstar.sources.tables import source_fingerprint

OUTPUT_DIR_CONF = "panelstar.output.dir"
DATABASE_CONF = "panelstar.database"
DEFAULT_DATABASE = "indicator_star"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    ``spark.checkpoint.dir`` where the cluster names one, else a folder under the warehouse
    folder, which the driver and the executors share as well.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    The written table survives the loss of executors, makes every later use
    of ``df`` read the same rows, and is computed once (a reliable RDD
    checkpoint would compute an unpersisted plan twice).  The folder is
    removed when this Python process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/panelstar-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``cut_lineage`` made, if the JVM is still there to do it."""
    with contextlib.suppress(Exception):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@functools.cache
def code_key() -> str:
    """Changes with the code that derives stored tables."""
    package = resources.files("panelstar")
    found = hashlib.sha256()
    for part in ("functions", "operators", "plans", "sources", "streaming"):
        for module in sorted(package.joinpath(part).iterdir(), key=lambda x: x.name):
            if module.name.endswith(".py"):
                found.update(module.read_bytes())
    return found.hexdigest()[:16]


def tables_per_snapshot(
    spark: SparkSession,
    source_dir: str,
    sources: Sequence[str],
    kind: str,
    build: Callable[[], dict[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Tables derived from source tables, computed once per snapshot of those sources.

    ``build`` returns the derived tables as lazy plans.  They are written to the
    shared folder (``checkpoint_dir``) under a key of the source files
    (``source_fingerprint``) and of this library's code, followed by a
    ``complete`` marker listing them; every later call over unchanged
    sources reads the stored tables.  A changed, added or removed
    source file gives a new key and a fresh build, and a build cut short
    leaves no marker and is redone.
    """
    root = checkpoint_dir(spark)
    key = f"{code_key()}-{source_fingerprint(spark, source_dir, sources)}"
    folder = f"{root}/panelstar-{kind}-{key}"
    try:
        names = [r.table_name for r in spark.read.parquet(f"{folder}/complete").collect()]
    except AnalysisException:
        tables = build()
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        names = list(tables)
        spark.createDataFrame([(n,) for n in names], "table_name string").write.mode(
            "overwrite"
        ).parquet(f"{folder}/complete")
    return {n: spark.read.parquet(f"{folder}/{n}") for n in names}


def output_root(spark: SparkSession) -> str:
    """Folder for exports and job outputs.

    ``panelstar.output.dir`` when set, else the session's warehouse folder.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def database(spark: SparkSession) -> str:
    """Catalog database holding the stored warehouse tables."""
    return spark.conf.get(DATABASE_CONF, None) or DEFAULT_DATABASE
