"""Warehouse load: declared types, dimensions first, a fact with key problems refused."""

from __future__ import annotations

from panelstar.plans import refresh, reports, star as st
from tests.star_fixture import small_inputs


def test_load_refuses_duplicate_fact_and_accepts_clean_one(spark, scratch):
    history, feeds, classes, continents = small_inputs(spark)
    bad = st.assemble_star(history, feeds, classes, continents)
    loaded = {r.table_name: r.rows_loaded for r in refresh.load_warehouse(spark, bad, "wh_test").collect()}
    assert loaded == {"dim_time": 3, "dim_location": 3, "dim_religion": 4, "fact": 0}
    types = {r.col_name: r.data_type for r in spark.sql("DESCRIBE wh_test.fact").collect()}
    assert types["conflict_level"] == "varchar(50)" and types["growth_rate"] == "double"
    clean_feeds = st.CleanFeeds(**{**feeds.__dict__, "gdp": feeds.gdp.filter("entity = 'Aland'")})
    good = st.assemble_star(history, clean_feeds, classes, continents)
    loaded = {r.table_name: r.rows_loaded for r in refresh.load_warehouse(spark, good, "wh_test").collect()}
    assert loaded["fact"] == 4
    # A later session's catalog does not know the tables, but their folders are there.
    for table in loaded:
        spark.sql(f"DROP TABLE wh_test.{table}")
    again = {r.table_name: r.rows_loaded for r in refresh.load_warehouse(spark, good, "wh_test").collect()}
    assert again == loaded
    loaded = {r.table_name: r.rows_loaded for r in refresh.load_warehouse(spark, bad, "wh_test").collect()}
    assert loaded["fact"] == 0


def test_csv_export_and_sql_views(spark, scratch):
    history, feeds, classes, continents = small_inputs(spark)
    star = st.assemble_star(history, feeds, classes, continents)
    counts = {r.table_name: r.rows_written for r in refresh.export_star_csv(spark, star, scratch).collect()}
    assert counts == {"dim_time": 3, "dim_location": 3, "dim_religion": 4, "fact": 5}
    stored = refresh.store_star(spark, star, f"{scratch}/star")
    refresh.register_star_views(stored)
    via_sql = sorted(tuple(r) for r in spark.sql(refresh.STAR_VIEW_CHECK_SQL).collect())
    via_df = sorted(tuple(r) for r in reports.indicators_by_religion_class(stored).collect())
    assert via_sql == via_df
