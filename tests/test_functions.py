"""Column expressions on hand-written values."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelstar.functions.levels import conflict_level, decade
from panelstar.functions.text import (
    is_number,
    norm_name,
    parse_grouped_whole,
    parse_percent,
    to_number,
    to_whole,
)
from panelstar.plans.scrape import split_by_share


def _col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_follow_the_decimal_rule(spark):
    values = ["1e3", "NaN", "1d", "<0.1", "1,234", " 2.5 ", ".5", "-3", "inf", "", None, "1.", "+4E-2"]
    got = _col(spark, values, "string", to_number)
    assert got == [1000.0, None, None, None, None, 2.5, 0.5, -3.0, None, None, None, 1.0, 0.04]
    flags = _col(spark, values, "string", is_number)
    assert flags == [g is not None for g in got]


def test_grouped_whole_numbers(spark):
    got = _col(spark, ["1,234,567", "N.A.", "1 234", "-12,000", ""], "string", parse_grouped_whole)
    assert got == [1234567, None, None, -12000, None]


def test_percent_cells(spark):
    got = _col(spark, ["0.89 %", "-1.5%", "N.A.", "", "nan", "na", "1,5 %", None], "string", parse_percent)
    assert got == [0.89, -1.5, None, None, None, None, None, None]


def test_conflict_thresholds_and_null_is_high(spark):
    got = _col(spark, [99.0, 100.0, 999.0, 1000.0, None], "double", conflict_level)
    assert got == ["Baixo", "Médio", "Médio", "Alto", "Alto"]


def test_decade_floors(spark):
    assert _col(spark, [2016, 2010, 1955, -5], "int", decade) == [2010, 2010, 1950, -10]


def test_name_conforming_trims_unicode_space_and_keeps_accents(spark):
    values = ["\tSÃO Vale\u00a0", "\u00a0 Aland\n", None]
    assert _col(spark, values, "string", norm_name) == ["são vale", "aland", ""]
    keep_null = _col(spark, values, "string", lambda c: norm_name(c, null_as_empty=False))
    assert keep_null[2] is None


def test_split_by_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5, 50.0), (7, 50.0), (10, None)], "t bigint, p double")
    urban, rural = split_by_share(F.col("t"), F.col("p"))
    got = [tuple(r) for r in df.select(urban, rural).collect()]
    assert got == [(2, 3), (4, 3), (None, None)]


def test_numbers_are_trimmed_once(spark):
    assert _col(spark, ["\u00a07 ", "+12", "1.5", None], "string", to_whole) == [7, 12, None, None]
    for parse in (to_number, to_whole):
        plan = spark.range(1).select(parse(F.col("id").cast("string")).alias("n"))._jdf.queryExecution().optimizedPlan()
        assert plan.toString().count("trim(") == 1
