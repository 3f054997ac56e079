"""The load that keeps clear facts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from panelstar.plans import quarantine, star as st
from panelstar.plans.refresh import plain_columns
from panelstar.plans.star import FACT_COLUMNS
from tests.star_fixture import small_inputs


def loaded(spark, star, db):
    fact = {tuple(r) for r in quarantine.load_clear_facts(spark, star, db).collect()}
    return fact, {tuple(r) for r in spark.table(f"{db}.fact_quarantine").collect()}


def test_contradicting_and_broken_rows_are_set_aside(spark):
    history, feeds, classes, continents = small_inputs(spark)
    star = st.assemble_star(history, feeds, classes, continents)
    rows = [tuple(r) for r in star.fact.collect()]
    keys = Counter(r[:4] for r in rows)
    clear = {r for r in rows if keys[r[:4]] == 1}
    assert len(clear) == 3
    sound = rows[0][:4]
    broken = [
        (99, *rows[0][1:]),  # no such year
        (None, *rows[0][1:]),
        (*sound[:3], None, *rows[0][4:]),
        (*sound[:3], "x" * 51, *rows[0][4:]),
    ]
    # Rows that are equal throughout, nulls included, are one row.
    copies = [r for r in rows if r in clear] * 2
    fact = spark.createDataFrame(rows + copies + broken, plain_columns("fact"))
    whole = st.Star(star.dim_time, star.dim_location, star.dim_religion, fact)
    for _ in range(2):
        good, bad = loaded(spark, whole, "quarantine_test")
        assert good == clear and bad == (set(rows) | set(broken)) - clear
    assert spark.table("quarantine_test.dim_location").count() == 3
    # A later load replaces both tables.
    empty = st.Star(star.dim_time, star.dim_location, star.dim_religion, fact.limit(0))
    assert loaded(spark, empty, "quarantine_test") == (set(), set())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_distinct_fact_is_in_one_of_the_tables(spark, data_dir, tables):
    star = st.star_from_sources(spark, os.path.join(data_dir, tables))
    rows = {tuple(r) for r in star.fact.select(*FACT_COLUMNS).collect()}
    keys = Counter(r[:4] for r in rows)
    good, bad = loaded(spark, star, "quarantine_test")
    assert good == {r for r in rows if keys[r[:4]] == 1} and bad == rows - good
    assert good
