"""Distributed profiling: the statistics behind summary tables and charts.

Every operator returns a small table and keeps the work on the executors:
wide statistics are one partial aggregate over the input, quantiles use the
bucketed exact method of ``quantiles``, and per-subject parameters (one row
per subject) are the only thing broadcast back onto the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstar.operators.quantiles import exact_quantiles

DESCRIBE_COLUMNS = ("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
BOX_COLUMNS = ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name, value`` (double), keeping ``keep``.

    A kept column may also be one of the unpivoted ones.
    """
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    cast = df.select(*kept, *[F.col(c).cast("double").alias(c) for c in columns])
    long = cast.unpivot([f"_keep_{c}" for c in keep], list(columns), "column_name", "value")
    for c in keep:
        long = long.withColumnRenamed(f"_keep_{c}", c)
    return long


def _names_table(df: DataFrame, names: Sequence[str], col: str = "column_name") -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias(col)
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column.

    NULLs are ignored; a column without values has count 0 and NULL elsewhere.
    """
    stats = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(c).cast("bigint").alias("count"),
                    F.avg(F.col(c).cast("double")).alias("mean"),
                    F.stddev_samp(F.col(c).cast("double")).alias("std"),
                    F.min(F.col(c).cast("double")).alias("min"),
                    F.max(F.col(c).cast("double")).alias("max"),
                )
                for c in columns
            ]
        ).alias("_s")
    ).select(F.inline("_s"))
    quart = exact_quantiles(
        to_long(df, columns), ["column_name"], "value", (0.25, 0.5, 0.75), ("q25", "q50", "q75")
    ).drop("count")
    return stats.join(quart, "column_name", "left").select(*DESCRIBE_COLUMNS)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Declared type and present/missing counts of every column of every table."""
    out = None
    for name, df in tables.items():
        row = df.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.count(F.col(f"`{f.name}`")).cast("bigint").alias("non_null"),
                        (F.count(F.lit(1)) - F.count(F.col(f"`{f.name}`"))).cast("bigint").alias("nulls"),
                    )
                    for f in df.schema.fields
                ]
            ).alias("_p")
        ).select(F.lit(name).alias("table_name"), F.inline("_p"))
        out = row if out is None else out.unionByName(row)
    return out


def value_counts(subjects: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Frequencies of each subject's non-NULL values, ranked most frequent first.

    ``subjects`` maps a subject name to ``(table, column)``.  Ties rank by
    value in code-point order.
    """
    out = None
    for subject, (df, column) in subjects.items():
        counts = (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .select(F.lit(subject).alias("subject"), "value", "count")
        )
        out = counts if out is None else out.unionByName(counts)
    rank = Window.partitionBy("subject").orderBy(F.desc("count"), F.asc("value"))
    return out.withColumn("rank", F.row_number().over(rank).cast("int"))


def _subject_bounds(long: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Per subject: n, lo, hi (widened by 0.5 when equal), bin count and width."""
    spark = long.sparkSession
    nbins = spark.createDataFrame([(k, int(v)) for k, v in bins.items()], "subject string, bins int")
    raw = long.filter(F.col("value").isNotNull()).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    same = F.col("_lo") == F.col("_hi")
    return (
        raw.join(F.broadcast(nbins), "subject")
        .select(
            "subject",
            "n",
            "bins",
            F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
            F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
        )
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    )


def histogram(long: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms of ``long(subject, value)``; empty bins included.

    A value x falls in bin min(n, floor((x - lo) / w) + 1).  Subjects without
    values have no rows.
    """
    bounds = _subject_bounds(long, bins)
    values = long.filter(F.col("value").isNotNull()).join(F.broadcast(bounds), "subject")
    binned = values.select(
        "subject",
        F.least(
            F.col("bins"), (F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1).cast("int")
        ).alias("bin"),
    )
    counts = binned.groupBy("subject", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(
        "subject", "lo", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin")
    )
    return all_bins.join(counts, ["subject", "bin"], "left").select(
        "subject",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def gaussian_density(long: DataFrame, bins: Mapping[str, int], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each subject on ``points`` grid points.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample std).  ``scaled``
    multiplies the density by n and the subject's histogram bin width, to
    overlay its histogram.  Each row contributes to every grid point inside
    one generated stage; a partial aggregate per task reduces that to one row
    per grid point before the shuffle.  Subjects with n < 2 or s = 0 have no rows.
    """
    spark = long.sparkSession
    nbins = spark.createDataFrame([(k, int(v)) for k, v in bins.items()], "subject string, bins int")
    vals = long.filter(F.col("value").isNotNull())
    stats = (
        vals.groupBy("subject")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))
        .join(F.broadcast(nbins), "subject")
    )
    grid = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    expanded = vals.join(F.broadcast(stats.select("subject", "lo", "step", "h")), "subject").select(
        "subject", "value", "lo", "step", "h", grid
    )
    g = F.col("lo") + (F.col("point") - 1) * F.col("step")
    z = (g - F.col("value")) / F.col("h")
    sums = expanded.groupBy("subject", "point").agg(F.sum(F.exp(-z * z / 2)).alias("_k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    out = sums.join(F.broadcast(stats), "subject").select(
        "subject",
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + (F.col("point") - 1) * F.col("step")).alias("x"),
        (F.col("_k") / norm).alias("density"),
    )
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    return out.join(F.broadcast(stats.select("subject", "n", "hi", "lo", "bins")), "subject").select(
        "subject", "point", "x", "density", (F.col("density") * F.col("n") * width).alias("scaled")
    )


def box_stats(long: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts per group.

    Groups present in ``long`` but without values get NULL statistics and 0
    outliers.
    """
    g = list(group_cols)
    q = exact_quantiles(long, g, value_col, (0.25, 0.5, 0.75), ("q1", "median", "q3")).drop("count")
    fences = q.select(
        *g,
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"),
    )
    v = F.col(value_col)
    # ``fences`` has one row per group.
    whiskers = (
        long.filter(v.isNotNull())
        .join(F.broadcast(fences.select(*g, "_lo_fence", "_hi_fence")), g)
        .groupBy(*g)
        .agg(
            F.min(F.when(v >= F.col("_lo_fence"), v)).cast("double").alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi_fence"), v)).cast("double").alias("whisker_high"),
            F.count_if((v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).alias("outliers"),
        )
    )
    groups = long.select(*g).distinct()
    return (
        groups.join(fences, g, "left")
        .join(whiskers, g, "left")
        .select(
            *g,
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        )
    )


def outlier_rows(long: DataFrame, stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows of ``long`` whose value lies outside their group's whiskers."""
    g = list(group_cols)
    w = stats.select(*g, "whisker_low", "whisker_high").filter(F.col("whisker_low").isNotNull())
    return long.join(F.broadcast(w), g).filter(
        (F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of measures over rows where both are present.

    One aggregate computes the co-moments of every unordered pair; r is NULL
    when fewer than two rows pair up or either side is constant on them.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    aggs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs.append(
            F.struct(
                F.lit(a).alias("x"),
                F.lit(b).alias("y"),
                F.regr_count(y, x).cast("bigint").alias("pairs"),
                F.regr_sxx(y, x).alias("sxx"),
                F.regr_syy(y, x).alias("syy"),
                F.regr_sxy(y, x).alias("sxy"),
            )
        )
    moments = df.agg(F.array(*aggs).alias("_m")).select(F.inline("_m"))
    defined = (F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(
        defined,
        F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(
            F.greatest(
                F.lit(-1.0),
                F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))),
            )
        ),
    )
    half = moments.select("x", "y", r.alias("r"), "pairs")
    mirror = half.filter(F.col("x") != F.col("y")).select(
        F.col("y").alias("x"), F.col("x").alias("y"), "r", "pairs"
    )
    return half.unionByName(mirror)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with sketch-based quartiles, in one pass.

    ``percentile_approx`` keeps a bounded mergeable sketch per task; with the
    default accuracy the rank error is at most count / 10000.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(c).cast("bigint").alias("count"),
                    F.min(F.col(c).cast("double")).alias("min"),
                    F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias("_q"),
                    F.max(F.col(c).cast("double")).alias("max"),
                )
                for c in columns
            ]
        ).alias("_a")
    ).select(F.inline("_a"))
    return row.select(
        "column_name",
        "count",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )
