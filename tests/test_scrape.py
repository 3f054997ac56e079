"""Crawl jobs on an invented crawl log with repeated, failed and empty fetches."""

from __future__ import annotations

import datetime as dt

import pytest

from panelstar.plans import scrape
from tests.pages_fixture import INDEX, SCHEMA, area_url, crawl_rows, index_page


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(crawl_rows(), SCHEMA)


def test_latest_usable_fetch_per_url(pages):
    got = {r.url: (r.page_id, r.fetches, r.usable_fetches) for r in scrape.latest_fetches(pages).collect()}
    assert got[area_url("alfa")] == (4, 3, 2)
    assert area_url("echo") not in got
    assert len(got) == 6


def test_links_last_listing_wins_and_rows_without_link_skipped(pages):
    got = {r.country: r.url for r in scrape.country_links(pages).collect()}
    assert got == {
        "Alfa & Co": area_url("alfa"),
        "Bravo": area_url("bravo"),
        "Charlie": area_url("charlie"),
        "Delta": area_url("delta"),
        "Echo": area_url("echo"),
    }


def test_snapshot_and_rejects(pages):
    snap, rejects = scrape.snapshot(pages)
    got = {(r.country, r.population): (r.urban_percent, r.urban_population, r.rural_population,
                                       r.country_url) for r in snap.collect()}
    assert got[("Alfa & Co", 1000)] == (36.0, 360, 640, area_url("alfa"))
    assert ("Bravo", 2000) in got and ("Bravo", 2500) in got
    assert got[("Nolink", 5)][3] is None
    assert [(r.url, r.row_pos, r.country, r.raw_population) for r in rejects.collect()] == [
        (INDEX + "1", 4, "Charlie", "N.A.")
    ]


def test_header_roles_take_free_roles_in_order(pages):
    pages_links = scrape.country_links(pages)
    roles = {r.country: r for r in scrape.roles_from_nodes(scrape.area_nodes(pages, pages_links)).collect()}
    assert set(roles) == {"Alfa & Co", "Bravo"}
    b = roles["Bravo"]
    assert (b.year_column, b.population_column, b.growth_column) == ("Yearly % Change", "Population", None)
    assert (b.urban_percent_column, b.urban_population_column) == ("Urban Pop %", "Urban Population")
    a = roles["Alfa & Co"]
    assert a.growth_column == "Yearly % Change" and a.population_column == "Population"


def test_history_rows_and_rejects(pages):
    hist, rejects = scrape.history_with_rejects(pages)
    rows = sorted((tuple(r) for r in hist.collect()), key=str)
    assert ("Alfa & Co", 2024, 1001, 1.1, 50.0, 500, 501) in rows
    assert ("Alfa & Co", 2023, 990, None, None, None, None) in rows
    assert ("Alfa & Co", None, None, -0.5, 40.0, -3, None) in rows
    # Bravo's "Yearly % Change" holds the year role, so growth is NULL.
    assert ("Bravo", None, 2400, None, 10.0, 240, 2160) in rows
    reasons = {r.country: r.reason for r in rejects.collect()}
    assert set(reasons) == {"Charlie", "Delta", "Echo"}
    assert "fetch" in reasons["Charlie"] and "fetch" in reasons["Echo"]
    assert "heading" in reasons["Delta"]


def test_snapshot_history_check(pages):
    snap, _ = scrape.snapshot(pages)
    got = sorted(tuple(r) for r in scrape.compare_snapshot_history(snap, scrape.history(pages)).collect())
    assert got == [("Alfa & Co", 1000, 1001, -1, -1 / 1001)]


def test_snapshot_header_may_follow_group_titles(spark):
    titles = "<thead><tr><th colspan=3>Area</th><th colspan=3>Figures</th></tr><tr><th>#"
    page = index_page([("Alfa", None, "1,000")]).replace("<thead><tr><th>#", titles)
    rows = [(1, INDEX + "1", dt.datetime(2025, 2, 25), 200, page)]
    nodes = scrape.index_nodes(spark.createDataFrame(rows, SCHEMA))
    got = scrape.snapshot_from_rows(scrape.snapshot_rows(nodes), scrape.links_from_index(nodes)).collect()
    assert [(r.country, r.population, r.urban_population) for r in got] == [("Alfa", 1000, 360)]
