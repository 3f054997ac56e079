"""Stored tables in which the rows of some keys can be replaced safely."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """A table whose rows lie in hash buckets of their key.

    A replacement writes the buckets that it touches to a new folder, and then one small file that
    names the folder of every bucket. Readers follow the newest such file. So a replacement either
    happens as a whole or, if it is stopped, not at all, and readers keep the rows they began with.
    Nothing is deleted: buckets that were replaced stay on disk. Keys must not be null, and only one
    job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: str, buckets: int = 16) -> None:
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.columns, self.schema = columns, T.StructType.fromDDL(columns)

    def read(self) -> DataFrame:
        """All rows; none before the first replacement."""
        return self._read(self._newest()[1])

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """``rows`` take the place of all rows of the given keys. Each of them must have such a key."""
        keys = keys.select(self.key).distinct()
        touched = {r[0] for r in keys.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        version, folders = self._newest()
        old = self._read({b: x for b, x in folders.items() if b in touched}).join(keys, self.key, "left_anti")
        merged = old.select(self.schema.names).unionByName(rows.select(self.schema.names))
        folder = uuid.uuid4().hex
        written = merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        written.write.partitionBy("bucket").parquet(f"{self.path}/rows/{folder}")
        stored = self.spark.read.schema(f"{self.columns}, bucket int")
        filled = stored.parquet(f"{self.path}/rows/{folder}").select("bucket").distinct().collect()
        folders = {b: x for b, x in folders.items() if b not in touched} | {r[0]: folder for r in filled}
        index = self.spark.createDataFrame([(version + 1, folders)], "version bigint, folders map<int,string>")
        index.coalesce(1).write.mode("append").parquet(f"{self.path}/index")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _newest(self) -> tuple[int, dict[int, str]]:
        """The last version and the folder of each bucket that has rows."""
        try:
            index = self.spark.read.schema("version bigint, folders map<int,string>").parquet(f"{self.path}/index")
        except AnalysisException:
            return 0, {}
        row = index.agg(F.max("version"), F.max_by("folders", "version")).first()
        return row[0] or 0, row[1] or {}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/rows/{x}/bucket={b}" for b, x in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)
