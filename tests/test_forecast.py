"""Population forecasts: held-out accuracy, and no use of later years."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import median

import pytest

from panelstar.plans import annual, forecast, scrape
from tests.plain import rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_better_than_the_last_growth_and_mostly_within_range(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = forecast.population_forecast(spark, folder).collect()
    assert all(0 < r.low <= r.forecast <= r.high < math.inf for r in rows)
    assert len({r[:3] for r in rows}) == len(rows)
    listed = defaultdict(dict)
    for entity, year, people in rows_of(annual.listed_populations(scrape.stored_history(spark, folder)[0]), "*"):
        listed[entity][year] = people
    able = {o: [e for e, years in listed.items() if sum(y <= o for y in years) > 1] for o in (2015, 2025)}
    want = {(e, 2015, y) for e in able[2015] for y in listed[e] if 2015 < y <= 2025}
    assert {r[:3] for r in rows} == want | {(e, 2025, y) for e in able[2025] for y in range(2030, 2051, 5)}
    tested = [r for r in rows if r.origin == 2015]
    errors, simple = [], []
    for r in tested:
        a, b = sorted(y for y in listed[r.entity] if y <= 2015)[-2:]
        old, new = listed[r.entity][a], listed[r.entity][b]
        errors.append(abs(r.forecast / r.population - 1))
        simple.append(abs(new * (new / old) ** ((r.year - b) / (b - a)) / r.population - 1))
    assert median(errors) <= median(simple)
    assert 0.65 <= sum(r.low <= r.population <= r.high for r in tested) / len(tested) <= 0.95


def test_later_years_change_nothing(spark):
    columns = "country string, year int, population bigint"
    rows = [("A", 2005, 100), ("A", 2010, 110), ("A", 2015, 121), ("B", 2015, 5), ("C", 1990, 10), ("C", 1991, 90)]
    later = [("A", 2020, 133), ("B", 2020, 6), ("C", 2020, 7)]
    got = []
    for factor in (1, 50):
        history = spark.createDataFrame(rows + [(c, y, p * factor) for c, y, p in later], columns)
        found = forecast.forecast_populations(history).where("origin = 2015").collect()
        got.append({r.entity: (r.forecast, r.low, r.high) for r in found})
    assert got[0] == got[1] and set(got[0]) == {"a", "c"}
    assert got[0]["a"][0] == pytest.approx(133.1)
    assert forecast.forecast_populations(history.limit(0)).isEmpty()
