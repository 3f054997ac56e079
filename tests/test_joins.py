"""Splittable left joins: same rows as a left join, and a hot right key is split."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import pytest

from panelstar.operators.joins import left_join_chain_splittable, left_join_splittable
from panelstar.plans import scrape, star as st


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_same_rows_as_left_join_with_repeats_gaps_and_nulls(spark):
    left = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 11), ("b", 2, 20), ("c", 3, None), ("", 4, 40)],
        "k string, y int, v int",
    )
    right = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 2.0), ("a", 1, None), ("b", 2, None), ("z", 9, 9.0), (None, 1, 5.0), ("a", None, 6.0)],
        "k string, y int, m double",
    )
    got = left_join_splittable(left, right, ["k", "y"]).select("k", "y", "v", "m")
    expected = left.join(right, ["k", "y"], "left").select("k", "y", "v", "m")
    assert _rows(got) == _rows(expected)
    assert len(_rows(got)) == 2 * 3 + 1 + 1 + 1


def test_chain_same_rows_as_chained_left_joins(spark):
    left = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 11), ("b", 2, 20), ("c", 3, None)], "k string, y int, v int"
    )
    first = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 2.0), ("b", 2, None), ("z", 9, 9.0), (None, 1, 5.0)], "k string, y int, m double"
    )
    second = spark.createDataFrame([("b", 2, "x"), ("b", 2, "y"), ("c", 3, "z")], "k string, y int, s string")
    third = spark.createDataFrame([], "k string, y int, t double")
    got = left_join_chain_splittable(left, [first, second, third], ["k", "y"]).select("k", "y", "v", "m", "s", "t")
    expected = (
        left.join(first, ["k", "y"], "left").join(second, ["k", "y"], "left").join(third, ["k", "y"], "left")
    ).select("k", "y", "v", "m", "s", "t")
    assert _rows(got) == _rows(expected)
    assert len(_rows(got)) == 2 * 2 + 2 + 1


@pytest.mark.parametrize(
    "join", [left_join_splittable, lambda left, right, keys: left_join_chain_splittable(left, [right], keys)]
)
def test_hot_right_key_is_split_by_adaptive_execution(spark, join):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = spark.range(200).select(F.col("id").cast("int").alias("k"), F.lit(1).alias("v"))
        # A third of the right rows share key 0.
        hot = spark.range(3000).select(F.lit(0).alias("k"), F.col("id").cast("double").alias("m"))
        rest = spark.range(1, 6001).select((F.col("id") % 200).cast("int").alias("k"), F.col("id").cast("double").alias("m"))
        right = hot.unionByName(rest).repartition(8)
        joined = join(left, right, ["k"])
        rows = joined.collect()  # runs the plan whose final form is read below
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
        plain = left.join(right, ["k"], "left")
        assert len(rows) == plain.count() == 9000
        assert joined.filter("k = 0").count() == 3000 + 30  # ids 200, 400, ..., 6000 also have key 0
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_panel_equals_chained_left_joins(spark, data_dir):
    source_dir = os.path.join(data_dir, "odd")
    history = st.conform_history(scrape.stored_history(spark, source_dir)[0])
    feeds = st.clean_feeds(spark, source_dir)
    plain = history
    for feed in st.feed_keyed_tables(feeds).values():
        plain = plain.join(feed, ["entity", "year"], "left")
    plain = plain.withColumn("conflict_level", F.coalesce("conflict_level", F.lit("Baixo"))).withColumn(
        "dominant_religion", F.coalesce("dominant_religion", F.lit(st.UNKNOWN_RELIGION))
    ).select(*st.PANEL_COLUMNS)
    assert _rows(st.merge_conformed(history, feeds)) == _rows(plain)
