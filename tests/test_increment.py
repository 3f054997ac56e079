"""A star that grows with deliveries of invented pages."""

from __future__ import annotations

from panelstar.plans import scrape, star as st
from panelstar.plans.increment import GrowingStar
from tests.pages_fixture import SCHEMA, area_page, crawl_rows, area_url
from tests.star_fixture import small_inputs


def named_facts(star):
    """The fact with names in place of ids."""
    fact = star.fact.join(star.dim_time.drop("decade"), "time_id").join(star.dim_location, "location_id")
    rows = fact.join(star.dim_religion, "religion_id").drop("time_id", "location_id", "religion_id").collect()
    return sorted((tuple(sorted(r.asDict().items())) for r in rows), key=str)


def ids(star):
    return {r.entity: r.location_id for r in star.dim_location.collect()}, {
        r.year: r.time_id for r in star.dim_time.collect()
    }


def test_star_follows_the_pages_and_keeps_its_ids(spark, scratch):
    _, feeds, classes, continents = small_inputs(spark)
    gdp = [("ALFA & co", None, 2024, 5.0), ("alfa & co", None, 2024, 6.0), ("bravo", None, 2024, 7.0)]
    feeds = st.CleanFeeds(**{**feeds.__dict__, "gdp": spark.createDataFrame(gdp, feeds.gdp.schema)})
    rows = {r[0]: r for r in crawl_rows()}
    # Bravo's page without a year column has no facts; this one has.
    bravo = area_page("Bravo", [("2024", "2,400", "1 %", "1", "10 %", "240", "x"), ("1999", "7", "", "", "", "", "")])
    rows[6] = (*rows[6][:4], bravo)
    first = [rows[i] for i in (1, 2, 3, 6)]
    delta = area_page("Delta", [("2010", "70", "1 %", "1", "1 %", "7", "x"), ("2024", "7", "", "", "", "", "")])
    second = [rows[4], rows[5], (20, area_url("delta"), rows[7][2], 200, delta)]
    # Alfa's later page lists other years, and a last one lists none at all.
    gone = (21, area_url("alfa"), rows[10][2].replace(year=2026), 200, area_page("Alfa", []))

    star = GrowingStar(spark, f"{scratch}/star", feeds, classes, continents, buckets=4)
    seen, known = [], ({}, {})
    for delivery in (first, second, [gone]):
        star.deliver(spark.createDataFrame(delivery, SCHEMA))
        seen += delivery
        now = star.read()
        history = scrape.history(spark.createDataFrame(seen, SCHEMA))
        assert named_facts(now) == named_facts(st.assemble_star(history, feeds, classes, continents))
        for before, after in zip(known, ids(now), strict=True):
            assert before.items() <= after.items()
            assert sorted(after.values()) == list(range(1, len(after) + 1))
            new = sorted(after.keys() - before.keys())
            assert [after[x] for x in new] == list(range(len(before) + 1, len(after) + 1))
        known = ids(now)
    assert known[0] == {"alfa & co": 1, "bravo": 2, "delta": 3} and known[1][2023] > known[1][2024]
    files = sorted(now.fact.inputFiles())
    star.deliver(spark.createDataFrame(second, SCHEMA))
    assert sorted(star.read().fact.inputFiles()) == files
