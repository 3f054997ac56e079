"""Source tables stored as Parquet, one folder (or file) per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir``.

    Only the columns a plan uses are read, and filters reach the scan, since
    Catalyst prunes and pushes down into the Parquet reader.
    """
    return spark.read.parquet(source_path(source_dir, name))


def source_fingerprint(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    """A key that changes whenever a file of the named source tables changes.

    It combines every file's path, length and modification time.  The
    binary-file reader lists the files as rows, and because the ``content``
    column is never selected no file body is read; the files are hashed and
    summed by one aggregate, so only one row reaches the driver however many
    files a table has.  A file that is added, removed, rewritten or renamed
    gives a new key.
    """
    files = spark.read.format("binaryFile").load([source_path(source_dir, n) for n in names])
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"),
    ).first()
    return f"{row['files']}-{row['bytes']}-{row['mix'] & 0xFFFFFFFFFFFFFFFF:016x}"
