"""Distributed exact quantiles and ordered ids against brute-force versions."""

from __future__ import annotations

import random

import numpy as np

from panelstar.operators.ordering import ordered_ids
from panelstar.operators.quantiles import exact_quantiles


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), ("a", "b", "c")).collect()[0]
    assert (row["count"], row.a, row.b, row.c) == (4, 1.75, 2.5, 3.25)


def test_quantiles_match_numpy_on_groups_with_repeats_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("big", 900), ("small", 3), ("one", 1), ("hot", 400)):
        for _ in range(n):
            v = rng.choice([1.0, 2.0, 2.0, 50.0]) if g == "hot" else round(rng.gauss(0, 10), 2)
            rows.append((g, v))
    rows += [("big", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    names = ("p0", "p25", "p50", "p90", "p100")
    # Few buckets force groups to span and share buckets.
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, names, buckets=3).collect()}
    assert "nulls" not in got
    for g in ("big", "small", "one", "hot"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g]["count"] == len(vals)
        for p, name in zip(probs, names):
            assert abs(got[g][name] - float(np.percentile(vals, p * 100))) < 1e-9


def test_ordered_ids_are_dense_and_sorted(spark):
    rng = random.Random(3)
    keys = list({"".join(rng.choice("abcé") for _ in range(rng.randint(0, 6))) for _ in range(500)})
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r.i, r.k) for r in ordered_ids(df, ["k"], "i", buckets=5).collect())
    want = list(enumerate(sorted(keys, key=lambda s: s.encode("utf-8")), start=1))
    assert got == want
