"""Versions of yearly figures, on pages invented for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelstar.plans import scrape, versions
from tests.pages_fixture import INDEX, SCHEMA, area_page, area_url, index_page

START = dt.datetime(2025, 1, 1)


def at(day):
    return START + dt.timedelta(days=day)


def test_versions_follow_the_fetches(spark):
    def page(**population):
        return area_page("Alfa", [(y[1:], p, "1 %", "1", "N.A.", "N.A.", "x") for y, p in population.items()])

    index = index_page([(name, "/world-population/alfa-population/", "1") for name in ("Alfa", "Twin")])
    bodies = [
        (0, 200, page(y2020="10", y2021="20")),
        (1, 200, page(y2020="10", y2021="21")),  # revised
        (2, 503, None),  # ends nothing
        (3, 200, page(y2020="10")),  # a year is gone
        (4, 200, page(y2020="10", y2021="21")),  # and back
        (4, 200, page(y2020="11", y2021="21")),  # at the same time, with a larger id
        (5, 200, "  "),
        (6, 200, page(y2020="N.A.", y2021="21")),
        (7, 200, page(y2020="N.A.", y2021="21")),
    ]
    rows = [(i, area_url("alfa"), at(day), status, html) for i, (day, status, html) in enumerate(bodies)]
    rows.append((100, INDEX + "1", at(0), 200, index))
    got = versions.versions(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {
        (2020, at(0), at(4), 10),
        (2020, at(4), at(6), 11),
        (2020, at(6), None, None),
        (2021, at(0), at(1), 20),
        (2021, at(1), at(3), 21),
        (2021, at(4), None, 21),
    }
    for country in ("Alfa", "Twin"):
        found = {(r.year, r.valid_from, r.valid_to, r.population) for r in got if r.country == country}
        assert found == want
    assert len(got) == 12


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_valid_versions_are_the_history(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    found = versions.population_versions(spark, folder)
    names = scrape.HISTORY_COLUMNS
    history = scrape.stored_history(spark, folder)[0].where("year is not null").select(*names)
    valid = found.where("valid_to is null").select(*names)
    assert valid.exceptAll(history).isEmpty() and history.exceptAll(valid).isEmpty()
    assert found.where("valid_to <= valid_from").isEmpty()
