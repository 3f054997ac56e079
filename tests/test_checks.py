"""Planted violations are found, each exactly once."""

from __future__ import annotations

from panelstar.operators.checks import column_violations, duplicate_keys, orphan_keys


def test_orphans_nulls_and_lengths(spark):
    dim = spark.createDataFrame([(1, "a" * 200), (2, "b" * 201)], "id int, name string")
    fact = spark.createDataFrame([(1, "x"), (1, "x"), (3, "y"), (None, None)], "id int, level string")
    got = orphan_keys(fact, {"id": (dim, "id")}).collect()
    assert [tuple(r) for r in got] == [("id", 1, 1)]
    viol = {r.column_name: (r.null_rows, r.too_long_rows) for r in
            column_violations(fact, "fact", not_null=("id", "level"), max_length={"level": 50}).collect()}
    assert viol == {"id": (1, 0), "level": (1, 0)}
    long = column_violations(dim, "dim", max_length={"name": 200}).collect()
    assert [(r.null_rows, r.too_long_rows) for r in long] == [(0, 1)]
    dups = duplicate_keys(fact, "fact", ["id", "level"]).collect()
    assert [(r.key_text, r.rows) for r in dups] == [("1|x", 2)]
