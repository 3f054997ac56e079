"""The latest indicators known by a year."""

from __future__ import annotations

import os

import pytest

from panelstar.plans import latest, scrape, star
from panelstar.sources.tables import read_source
from tests.plain import close, norm, rows_of
from tests.star_fixture import small_inputs

MEASURES = {
    "gdp": "gdp_per_capita",
    "education": "education_index",
    "life_expectancy": "life_expectancy",
    "mortality": "mortality_rate",
    "physicians": "physician_density",
}


def plain_latest(history, feeds, classes):
    order = dict(rows_of(classes, "religion", "ordinal"))
    known = []
    for feed, measure in MEASURES.items():
        values = {}
        for name, year, value in rows_of(getattr(feeds, feed), "entity", "year", measure):
            if value is not None:
                values.setdefault(norm(name), {}).setdefault(year, []).append(value)
        known.append((values, lambda x: sum(x) / len(x)))
    religions = {}
    for name, year, value in rows_of(feeds.religion, "state", "year", "dominant_religion"):
        religions.setdefault(norm(name), {}).setdefault(year, []).append(value)
    known.append((religions, lambda x: min(x, key=lambda r: order.get(r, 10**9))))
    found = []
    for entity, year in {(norm(c), y) for c, y in rows_of(history, "country", "year") if y is not None}:
        row = [entity, year]
        for values, pick in known:
            at = max((y for y in values.get(entity, ()) if y <= year), default=None)
            row += [None, None] if at is None else [pick(values[entity][at]), at]
        found.append(tuple(row))
    return sorted(found, key=lambda r: r[:2])


def test_values_are_carried_forward_but_never_back(spark):
    history, feeds, classes, _ = small_inputs(spark)
    got = {(r.entity, r.year): r for r in latest.latest_indicators(history, feeds, classes).collect()}
    assert len(got) == 4
    # The mean of two rows of 2000, five years later.
    assert (got["aland", 2005].gdp_per_capita, got["aland", 2005].gdp_year) == (10.5, 2000)
    assert (got["aland", 2005].dominant_religion, got["aland", 2005].religion_year) == ("b_all", 2000)
    assert got["brava", 2000].education_index is None and got["brava", 2000].education_year is None
    assert got["cora", 2016].physicians_year == 2016
    later = feeds.physicians.selectExpr("entity", "2017 AS year", "physician_density")
    feeds = star.CleanFeeds(**{**feeds.__dict__, "physicians": later})
    assert latest.latest_indicators(history, feeds, classes).where("physicians_year is not null").isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equal_to_a_plain_search(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = sorted(map(tuple, latest.latest_known_indicators(spark, folder).collect()), key=lambda r: r[:2])
    history, feeds = scrape.stored_history(spark, folder)[0], star.clean_feeds(spark, folder)
    assert close(got, plain_latest(history, feeds, read_source(spark, folder, "religion_classes")))
