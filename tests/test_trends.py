"""Continent trends and conflict onsets against plain versions."""

from __future__ import annotations

import math
import os

import pytest

from panelstar.plans import scrape, star, trends
from panelstar.sources.tables import read_source
from tests.plain import close, norm, rows_of


def plain_continents(history, lookup):
    rows = [
        (lookup.get(norm(c), "desconhecido"), c, y, p, u)
        for c, y, p, u in rows_of(history, "country", "year", "population", "urban_population")
        if y is not None and p is not None
    ]
    years = sorted({r[2] for r in rows})
    found = []
    for continent, year in sorted({(r[0], r[2]) for r in rows}):
        now = {c: (p, u) for k, c, y, p, u in rows if (k, y) == (continent, year)}
        world = sum(r[3] for r in rows if r[2] == year)
        before = years[years.index(year) - 1] if year != years[0] else None
        old = {c: p for k, c, y, p, _ in rows if (k, y) == (continent, before) and c in now}
        total, urban = sum(p for p, _ in now.values()), [(p, u) for p, u in now.values() if u is not None]
        urban_of, growth = sum(p for p, _ in urban), None
        new_sum, old_sum = sum(now[c][0] for c in old), sum(old.values())
        if new_sum > 0 and old_sum > 0:
            growth = (new_sum / old_sum) ** (1 / (year - before)) - 1
        found.append(
            (continent, year, len(now), total, total / world if world else None)
            + (sum(u for _, u in urban) / urban_of if urban_of else None, before, growth)
        )
    return found


def test_growth_compares_the_same_areas(spark):
    rows = [("A", 2000, 100, 50), ("A", 2010, 200, None), ("B", 2010, 1000, 10), ("C", 2005, 0, 0), ("D", None, 5, 5)]
    history = spark.createDataFrame(rows, "country string, year int, population bigint, urban_population bigint")
    lookup = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y")], "entity string, continent string")
    got = {(r.continent, r.year): r for r in trends.continent_trend(history, lookup).collect()}
    # 2005 comes before 2010, although continent X has no figures for it.
    assert (got["X", 2010].previous_year, got["X", 2010].annual_growth) == (2005, None)
    assert got["X", 2010].urban_share == 0.01
    assert (got["Y", 2005].share, got["Y", 2005].urban_share) == (None, None)
    more = history.unionByName(spark.createDataFrame([("A", 2005, 50, None)], history.schema))
    growth = {r.year: r.annual_growth for r in trends.continent_trend(more, lookup).where("continent = 'X'").collect()}
    assert growth[2010] == pytest.approx(4 ** (1 / 5) - 1)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_continents_of_the_history(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    lookup = dict(rows_of(read_source(spark, folder, "area_continents"), "entity", "continent"))
    got = sorted(map(tuple, trends.continent_population_trend(spark, folder).collect()))
    assert close(got, plain_continents(scrape.stored_history(spark, folder)[0], lookup))


def plain_onsets(areas, conflict, gdp, life):
    first = min(y for _, y, _ in conflict)
    high = {(norm(e), y) for e, y, d in conflict if d is not None and not math.isnan(d) and d >= 1000}
    onsets = [
        (e, y) for e, y in high
        if e in areas and y >= first + 5 and not any((e, y - i) in high for i in range(1, 6))
    ]
    means = []
    for feed in (gdp, life):
        values = {}
        for e, y, v in feed:
            values.setdefault((norm(e), y), []).append(v)
        means.append({k: sum(v) / len(v) for k, v in values.items()})
    found = []
    for offset in range(-5, 6):
        row = [offset]
        for values, compare in zip(means, (lambda a, b: a / b if b > 0 else None, lambda a, b: a - b), strict=True):
            pairs = [(values.get((e, y + offset)), values.get((e, y - 1))) for e, y in onsets]
            changes = [compare(a, b) for a, b in pairs if a is not None and b is not None]
            changes = [x for x in changes if x is not None]
            row += [len(changes), sum(changes) / len(changes) if changes else None]
        found.append(tuple(row))
    return found


def onset_inputs(history, feeds):
    areas = {norm(c) for (c,) in rows_of(history, "country")}
    parts = ((feeds.conflict, "total_deaths"), (feeds.gdp, "gdp_per_capita"), (feeds.life_expectancy, "life_expectancy"))
    return areas, *[rows_of(df, "entity", "year", measure) for df, measure in parts]


def test_onsets_need_quiet_years_before(spark):
    deaths = {1990: 1.0, 1993: 5000.0, 1995: 999.0, 2000: 1000.0, 2003: 3000.0, 2008: 2000.0, 2014: 9000.0}
    conflict = [("A ", y, d) for y, d in deaths.items()] + [("a", 2014, None), ("b", 2010, math.nan), ("c", 2010, 5e3)]
    measures = [(e, y, float(y)) for e in "ab" for y in range(1990, 2019)]
    frames = [
        spark.createDataFrame(rows, f"entity string, year int, {name} double")
        for rows, name in ((conflict, "total_deaths"), (measures, "gdp_per_capita"), (measures[:25], "life_expectancy"))
    ]
    assert {tuple(r) for r in trends.conflict_onsets(frames[0]).collect()} == {("a", 2000), ("a", 2014), ("c", 2010)}
    history = spark.createDataFrame([("A",), ("B",)], "country string")
    got = sorted(map(tuple, trends.around_onsets(history, *frames).collect()))
    assert close(got, plain_onsets({"a", "b"}, conflict, measures, measures[:25]))
    quiet = trends.around_onsets(history, frames[0].limit(0), *frames[1:]).collect()
    assert len(quiet) == 11 and all(r.gdp_onsets == 0 and r.life_change is None for r in quiet)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_onsets_of_the_feeds(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = sorted(map(tuple, trends.conflict_onset_effect(spark, folder).collect()))
    history, feeds = scrape.stored_history(spark, folder)[0], star.clean_feeds(spark, folder)
    assert close(got, plain_onsets(*onset_inputs(history, feeds)))
