"""Physical plans: filters reach the scan, Python runs only in the page parse,
and no window over fact rows runs in a single partition."""

from __future__ import annotations

import re

import pytest

from panelstar.plans import feeds as fd
from panelstar.plans import profiles, refresh, reports, star as st

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mortality_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(fd.mortality_clean(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(sex,All\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(age_group_code,Age_all\)", plan)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "number" not in read and "region_name" not in read


def test_index_pages_are_filtered_before_the_fetch_merge(spark, sf_small):
    from panelstar.plans import scrape

    pages = spark.read.parquet(f"{sf_small}/scraped_pages.parquet")
    plan = _plan(scrape.country_links(pages))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(url,", plan)


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("planstar"))
    return refresh.store_star(spark, st.star_from_sources(spark, sf_small), root)


@pytest.mark.parametrize(
    "job",
    [
        reports.indicators_by_religion_class,
        reports.urbanization_by_year_class,
        reports.mortality_by_class_continent,
        reports.indicators_by_continent_and_decade,
        profiles.describe_star_fact,
        profiles.star_box_stats,
        profiles.star_density_curves,
        profiles.star_correlations,
        profiles.star_histograms,
    ],
)
def test_star_jobs_stay_on_the_jvm_and_avoid_single_partition_windows(stored, job):
    plan = _plan(job(stored))
    assert not any(node in plan for node in PYTHON_NODES)
    # A single-partition exchange may only feed small tables (per bucket or
    # per group), never a window over the fact: such windows would show the
    # fact scan below a SinglePartition exchange with no aggregate between.
    for block in plan.split("Exchange SinglePartition")[1:]:
        below = block.split("Exchange ")[0]
        assert "Aggregate" in below or "fact" not in below
