"""Surrogate ids and running sums in a sort order, without all rows of a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstar.session import cut_lineage


#: Rows, about, of a task that groups a large table.
ROWS_PER_TASK = 500_000


def keyed_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with all rows of a key in one task, and more tasks the more ``rows`` there are.

    Groupings and windows over these keys then need no further shuffle, and what a task holds doesn't
    grow with the table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), *keys)


def ordered_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in ascending order of ``order_cols``.

    Rows are range-partitioned on the order columns into ``buckets`` ordered
    buckets; each bucket numbers its rows locally and adds the running count
    of the buckets before it.  Only the per-bucket counts (one row per
    bucket) meet in one place, so the numbering scales with the data.  The
    order columns should identify rows; ties get distinct ids in an
    unspecified order.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_bucket", F.spark_partition_id())
    # Both branches below must see the same bucket assignment.
    ranged = cut_lineage(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # ``offsets`` has one row per bucket, so broadcasting it is bounded by ``n``.
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def running_sum(df: DataFrame, group: str, order_cols: Sequence[str], value: str, sum_col: str) -> DataFrame:
    """Add ``sum_col``, the sum of ``value`` over the group's rows up to and with this one.

    A group may hold most of the rows: it is spread over ranges of the order columns, each summed by
    itself, and the totals of the ranges before are added (one row per range and group in it).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, group, *order_cols).withColumn("_bucket", F.spark_partition_id()))
    up_to = Window.unboundedPreceding, Window.currentRow
    inside = Window.partitionBy("_bucket", group).orderBy(*order_cols).rowsBetween(*up_to)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_bucket", group).agg(F.sum(value).alias("_total"))
    offsets = totals.select("_bucket", group, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_inside", F.sum(value).over(inside))
        .join(offsets, ["_bucket", group])
        .withColumn(sum_col, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_inside", "_offset")
    )
