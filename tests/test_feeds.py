"""Feed cleaning on hand-built feeds, including odd rows."""

from __future__ import annotations

from panelstar.plans import feeds as fd


def test_gdp_keeps_only_numbers_and_repeats(spark):
    raw = spark.createDataFrame(
        [
            ("A", "AAA", 2000, "1e3"),
            ("A", "AAA", 2000, "1e3"),
            (" B", None, 2001, "NaN"),
            ("C", "CCC", 2002, "1,5"),
            ("D", "DDD", 2003, None),
            ("E", "EEE", 2004, "<12"),
            ("F", "FFF", 2005, "-7.25"),
        ],
        "entity string, code string, year int, ny_gdp_pcap_pp_kd string",
    )
    got = sorted(tuple(r) for r in fd.clean_gdp(raw).collect())
    assert got == [("A", "AAA", 2000, 1000.0), ("A", "AAA", 2000, 1000.0), ("F", "FFF", 2005, -7.25)]


def test_education_scales_over_all_kept_rows(spark):
    raw = spark.createDataFrame(
        [("a", "X", 2000, "300", "1", "r"), ("b", "Y", 2001, "400", "1", "r"),
         ("c", "Z", 2002, "500", "1", "r"), ("d", "W", 2003, "N.A.", "1", "r")],
        "entity string, code string, year int, harmonized_test_scores string, "
        "ny_gdp_pcap_pp_kd string, world_region string",
    )
    got = {r.entity: r.education_index for r in fd.clean_education(raw).collect()}
    assert got == {"a": 0.0, "b": 50.0, "c": 100.0}
    const = raw.filter("entity = 'a'")
    assert [r.education_index for r in fd.clean_education(const).collect()] == [None]


def test_mortality_selects_exact_totals_and_keeps_null_rates(spark):
    raw = spark.createDataFrame(
        [
            (None, "W", "World", 2000, "All", "Age_all", "x", 1.0, 10.0),
            (None, "W", "World", 2000, "All", "Age_all", "x", 1.0, 11.0),
            ("r", "A", "A", 2000, "all", "Age_all", "x", 1.0, 12.0),
            ("r", "A", "A", 2000, "All", "Age00", "x", 1.0, 13.0),
            ("r", "A", "A", 2001, "All", "Age_all", "x", 1.0, None),
        ],
        "region_name string, country_code string, country_name string, year int, sex string, "
        "age_group_code string, age_group string, number double, death_rate_per_100000 double",
    )
    got = sorted((tuple(r) for r in fd.clean_mortality(raw).collect()), key=str)
    assert got == [("A", 2001, None), ("World", 2000, 10.0), ("World", 2000, 11.0)]


def test_conflict_total_null_when_any_count_null(spark):
    raw = spark.createDataFrame(
        [("a", "A", 2000, 10.0, 20.0, 30.0), ("b", "B", 2000, 500.0, None, 1.0),
         ("c", "C", 2000, 500.0, 400.0, 100.0)],
        "entity string, code string, year int, number_deaths_civilians__conflict_type_all double, "
        "number_deaths_unknown__conflict_type_all double, "
        "number_deaths_combatants__conflict_type_all double",
    )
    got = {r.entity: (r.total_deaths, r.conflict_level) for r in fd.classify_conflict(raw).collect()}
    assert got == {"a": (60.0, "Baixo"), "b": (None, "Alto"), "c": (1000.0, "Alto")}


def _religion(spark):
    classes = spark.createDataFrame(
        [("a_x", "A", 1), ("a_all", "A", 2), ("b_all", "B", 3)],
        "religion string, religion_class string, ordinal int",
    )
    feed = spark.createDataFrame(
        [
            (2000, "S", "5", "5", "1"),
            (2000, "S", "5", "5", "1"),
            (2000, "T", None, "NA", "n/a"),
            (2000, None, "1", "2", "3"),
            (2005, "S", "1", "2", "7"),
        ],
        "year int, state string, a_x string, a_all string, b_all string",
    )
    return feed, classes


def test_dominant_religion_ties_go_to_first_listed(spark):
    feed, classes = _religion(spark)
    got = {(r.year, r.state): (r.dominant_religion, r.religion_class, r.adherents)
           for r in fd.dominant_by_area_year(feed, classes).collect()}
    assert got == {
        (2000, "S"): ("a_x", "A", 5.0),
        (2000, "T"): ("a_x", "A", 0.0),
        (2005, "S"): ("b_all", "B", 7.0),
    }


def test_each_religion_cell_is_parsed_once(spark, capsys):
    fd.dominant_by_area_year(*_religion(spark)).explain()
    assert capsys.readouterr().out.count("RLIKE") == 3


def test_religion_long_keeps_every_cell_and_null_state(spark):
    feed, classes = _religion(spark)
    rows = fd.unpivot_religion(feed, classes).collect()
    assert len(rows) == 5 * 3
    null_state = [r for r in rows if r.state is None]
    assert len(null_state) == 3 and all(r.dominant_religion is None for r in null_state)
    t_rows = [r for r in rows if r.state == "T"]
    assert sorted(r.adherents for r in t_rows) == [0.0, 0.0, 0.0]


def test_stored_feeds_equal_their_cleaning_plans(spark, data_dir):
    import os

    from panelstar.plans import star as st

    source_dir = os.path.join(data_dir, "odd")
    stored = st.clean_feeds(spark, source_dir)
    lazy = st.clean_feeds_lazily(spark, source_dir)
    for name, df in stored.__dict__.items():
        expected = lazy.__dict__[name]
        assert df.dtypes == expected.dtypes, name
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr), name
