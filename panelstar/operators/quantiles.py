"""Exact quantiles with linear interpolation, computed in a distributed way.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory; on a large warehouse column that is the whole column.  Here the
distinct values (with their multiplicities) are range-partitioned into
ordered buckets, each bucket ranks its own values, and the ranks are made
global by adding the running counts of earlier buckets.  Only small tables
(one row per group and bucket, or per group and wanted rank) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstar.session import cut_lineage


def value_counts_by_group(long: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity ``_c``.

    A partial aggregate per task collapses repeated values before the shuffle.
    """
    return (
        long.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def ranked_values(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Global 0-based rank ranges ``[_first, _last]`` of each distinct value.

    Returns the ranked values and the per-(group, bucket) table
    ``_bucket, _offset, _size`` that locates ranks in buckets.
    """
    spark = counts.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(group_cols)
    ranged = counts.repartitionByRange(n, *g, value_col).withColumn(
        "_bucket", F.spark_partition_id()
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy(*g, "_bucket").agg(F.sum("_c").alias("_size"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    within = Window.partitionBy(*g, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = ranged.withColumn("_cum", F.sum("_c").over(within))
    # One row per group and bucket: bounded by groups x buckets.
    ranked = local.join(F.broadcast(offsets.select(*g, "_bucket", "_offset")), [*g, "_bucket"])
    ranked = ranked.select(
        *g,
        "_bucket",
        value_col,
        (F.col("_offset") + F.col("_cum") - F.col("_c")).alias("_first"),
        (F.col("_offset") + F.col("_cum") - 1).alias("_last"),
    )
    return ranked, offsets


def exact_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Per group: ``count`` of non-NULL values and the quantile ``names[i]`` of ``probs[i]``.

    The p-quantile of n sorted values v_0..v_(n-1) is at position p(n-1),
    interpolated linearly between its neighbours.  Groups without values
    are absent.
    """
    g = list(group_cols)
    counts = value_counts_by_group(long, g, value_col)
    ranked, offsets = ranked_values(counts, g, value_col, buckets)
    totals = offsets.groupBy(*g).agg(F.sum("_size").alias("count"))
    # Wanted ranks: floor and ceiling of p(n-1) for each p; few rows per group.
    pos = [F.struct(F.lit(i).alias("q"), (F.lit(p) * (F.col("count") - 1)).alias("pos"))
           for i, p in enumerate(probs)]
    wanted = totals.select(*g, "count", F.explode(F.array(*pos)).alias("_w")).select(
        *g, "count", F.col("_w.q").alias("_q"), F.col("_w.pos").alias("_pos")
    )
    wanted = wanted.select(
        *g,
        "count",
        "_q",
        "_pos",
        F.explode(
            F.array_distinct(
                F.array(F.floor("_pos").cast("bigint"), F.ceil("_pos").cast("bigint"))
            )
        ).alias("_rank"),
    )
    # Locate each wanted rank's bucket on the small offsets table.
    located = wanted.join(F.broadcast(offsets), g).filter(
        (F.col("_rank") >= F.col("_offset")) & (F.col("_rank") < F.col("_offset") + F.col("_size"))
    ).select(*g, "count", "_q", "_pos", "_rank", "_bucket")
    hits = ranked.join(F.broadcast(located), [*g, "_bucket"]).filter(
        (F.col("_rank") >= F.col("_first")) & (F.col("_rank") <= F.col("_last"))
    )
    per_q = hits.groupBy(*g, "count", "_q", "_pos").agg(
        F.min_by(value_col, "_rank").alias("_lo"), F.max_by(value_col, "_rank").alias("_hi")
    )
    frac = F.col("_pos") - F.floor("_pos")
    per_q = per_q.withColumn(
        "_v", F.col("_lo").cast("double") + frac * (F.col("_hi").cast("double") - F.col("_lo").cast("double"))
    )
    wide = per_q.groupBy(*g, "count").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )
    return wide.withColumn("count", F.col("count").cast("bigint"))
