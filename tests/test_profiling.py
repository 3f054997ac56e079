"""Profiling operators on hand-written columns and against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from panelstar.operators import profiling as pf


def test_histogram_bins_and_constant_column(spark):
    long = spark.createDataFrame(
        [("a", 0.0), ("a", 5.0), ("a", 10.0), ("a", None), ("b", 1.0), ("b", 1.0), ("c", None)],
        "subject string, value double",
    )
    got = {(r.subject, r.bin): (r.lower, r.upper, r["count"])
           for r in pf.histogram(long, {"a": 2, "b": 2, "c": 3}).collect()}
    assert got == {
        ("a", 1): (0.0, 5.0, 1), ("a", 2): (5.0, 10.0, 2),
        ("b", 1): (0.5, 1.0, 0), ("b", 2): (1.0, 1.5, 2),
    }


def test_box_stats_whiskers_and_outliers(spark):
    long = spark.createDataFrame(
        [("x", float(v)) for v in (1, 2, 3, 4, 100)] + [("empty", None)],
        "column_name string, value double",
    )
    got = {r.column_name: r for r in pf.box_stats(long, ["column_name"]).collect()}
    x = got["x"]
    assert (x.q1, x.median, x.q3, x.whisker_low, x.whisker_high, x.outliers) == (2, 3, 4, 1, 4, 1)
    e = got["empty"]
    assert e.q1 is None and e.whisker_low is None and e.outliers == 0
    rows = pf.outlier_rows(long, pf.box_stats(long, ["column_name"]), ["column_name"]).collect()
    assert [r.value for r in rows] == [100.0]


def test_correlation_pairs_complete_rows_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
        "a double, b double, c double",
    )
    got = {(r.x, r.y): (r.r, r.pairs) for r in pf.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert abs(got[("a", "b")][0] - 1.0) < 1e-12 and got[("a", "b")][1] == 3
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == (1.0, 4)
    assert got[("a", "c")][0] is None and got[("c", "c")][0] is None


def test_density_matches_brute_force(spark):
    rng = random.Random(11)
    xs = [rng.gauss(3, 2) for _ in range(300)]
    long = spark.createDataFrame([("g", x) for x in xs] + [("g", None)], "subject string, value double")
    got = sorted(pf.gaussian_density(long, {"g": 20}, points=50).collect(), key=lambda r: r.point)
    arr = np.array(xs)
    n, s = len(arr), arr.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(arr.min(), arr.max(), 50)
    dens = np.exp(-(((grid[:, None] - arr[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    width = (arr.max() - arr.min()) / 20
    assert len(got) == 50
    for r, g, d in zip(got, grid, dens):
        assert abs(r.x - g) < 1e-9 and abs(r.density - d) < 1e-12 and abs(r.scaled - d * n * width) < 1e-9


def test_describe_and_null_profile(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, None, "b"), (4, None, "c")],
                               "i int, e double, s string")
    got = {r.column_name: r for r in pf.describe(df, ["i", "e"]).collect()}
    i = got["i"]
    assert (i["count"], i.mean, i.min, i.q25, i.q50, i.q75, i.max) == (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert abs(i.std - np.std([1, 2, 3, 4], ddof=1)) < 1e-12
    assert got["e"]["count"] == 0 and got["e"].mean is None and got["e"].q50 is None
    prof = {r.column_name: (r.data_type, r.non_null, r.nulls) for r in pf.null_profile({"t": df}).collect()}
    assert prof == {"i": ("int", 4, 0), "e": ("double", 0, 4), "s": ("string", 3, 1)}


def test_value_counts_rank_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "v string")
    got = [(r.value, r["count"], r.rank) for r in
           sorted(pf.value_counts({"s": (df, "v")}).collect(), key=lambda r: r.rank)]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_approx_quartiles_within_rank_tolerance(spark):
    vals = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = pf.approx_quartiles(df, ["x"]).collect()[0]
    assert (r["count"], r["min"], r["max"]) == (1000, 1.0, 1000.0)
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert abs(q - (p * 999 + 1)) <= 0.01 * 1000
