"""Queries against their reference SQL run by DuckDB.

Feed queries are compared over the source tables; reports over a stored star.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from panelstar.plans import feeds as fd
from panelstar.plans import reports, scrape, star as st
from panelstar.plans import refresh

FEED_SQL = {
    "gdp_clean": (fd.gdp_clean, fd.GDP_CLEAN_SQL),
    "education_clean": (fd.education_clean, fd.EDUCATION_CLEAN_SQL),
    "life_expectancy_clean": (fd.life_expectancy_clean, fd.LIFE_EXPECTANCY_CLEAN_SQL),
    "mortality_clean": (fd.mortality_clean, fd.MORTALITY_CLEAN_SQL),
    "physicians_clean": (fd.physicians_clean, fd.PHYSICIANS_CLEAN_SQL),
    "conflict_levels": (fd.conflict_levels, fd.CONFLICT_LEVELS_SQL),
    "religion_long": (fd.religion_long, fd.RELIGION_LONG_SQL),
    "dominant_religion": (fd.dominant_religion, fd.DOMINANT_RELIGION_SQL),
    "page_latest_fetch": (lambda s, d: scrape.latest_fetches(s.read.parquet(f"{d}/scraped_pages.parquet")),
                          scrape.PAGE_LATEST_FETCH_SQL),
    "dim_religion": (st.dim_religion, st.DIM_RELIGION_SQL),
}

REPORT_SQL = {
    "indicators_by_religion": (reports.indicators_by_religion_class, reports.INDICATORS_BY_RELIGION_SQL),
    "urbanization_trend": (reports.urbanization_by_year_class, reports.URBANIZATION_TREND_SQL),
    "conflict_impact": (reports.conflict_level_impact, reports.CONFLICT_IMPACT_SQL),
    "mortality_by_region": (reports.mortality_by_class_continent, reports.MORTALITY_BY_REGION_SQL),
    "wealth_health": (reports.wealth_health_bubbles, reports.WEALTH_HEALTH_SQL),
    "indicators_by_continent_decade": (
        reports.indicators_by_continent_and_decade, reports.INDICATORS_BY_CONTINENT_DECADE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet") + glob.glob(f"{folder}/*/"):
        name = os.path.basename(f.rstrip("/")).removesuffix(".parquet")
        src = f if f.endswith(".parquet") else f"{f}*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
    return con


@pytest.mark.parametrize("name", sorted(FEED_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_queries_match_sql(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    job, sql = FEED_SQL[name]
    got = job(spark, folder)
    res = _duck(folder).execute(sql)
    assert got.columns == [c[0] for c in res.description]
    assert _rows(got.collect()) == _rows(res.fetchall())


@pytest.fixture(scope="module")
def stored_star(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    return refresh.store_star(spark, st.star_from_sources(spark, sf_small), root), root


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_match_sql_over_stored_star(stored_star, name):
    star, root = stored_star
    fn, sql = REPORT_SQL[name]
    got = fn(star)
    res = _duck(root).execute(sql)
    assert got.columns == [c[0] for c in res.description]
    assert _rows(got.collect()) == _rows(res.fetchall())
