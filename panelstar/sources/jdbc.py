"""Relational databases reached through a JDBC driver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append the rows of ``df`` to ``table``; each partition writes in parallel."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table, split into parallel range reads when a column is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties),
    )
