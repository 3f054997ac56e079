"""A small hand-built history and set of cleaned feeds (invented names and figures)."""

from __future__ import annotations

from panelstar.plans.star import CleanFeeds


def small_inputs(spark):
    history = spark.createDataFrame(
        [
            ("Aland", 2000, 1000, 0.5, 10.0, 100, 900),
            ("Aland", 2005, 500, None, None, None, None),
            ("Brava", 2000, 2000, -1.0, 50.0, 1000, 1000),
            ("Cora", 2016, 0, 0.0, None, None, None),
            ("Cora", None, 7, 0.0, None, None, None),
        ],
        "country string, year int, population bigint, growth_rate double, urban_percent double, "
        "urban_population bigint, rural_population bigint",
    )
    feeds = CleanFeeds(
        gdp=spark.createDataFrame(
            [("Aland", "A", 2000, 10.0), ("ALAND ", "A", 2000, 11.0), ("Nowhere", None, 2000, 1.0)],
            "entity string, code string, year int, gdp_per_capita double",
        ),
        education=spark.createDataFrame(
            [("brava", "B", 2000, None)], "entity string, code string, year int, education_index double"
        ),
        life_expectancy=spark.createDataFrame(
            [("\tbrava", "B", 2000, 70.0)], "entity string, code string, year int, life_expectancy double"
        ),
        mortality=spark.createDataFrame(
            [("Aland", 2000, None), ("Brava", 2000, 5.0)], "entity string, year int, mortality_rate double"
        ),
        physicians=spark.createDataFrame([("Cora", 2016, 2.5)], "entity string, year int, physician_density double"),
        conflict=spark.createDataFrame(
            [("Brava", "B", 2000, None, "Alto")],
            "entity string, code string, year int, total_deaths double, conflict_level string",
        ),
        religion=spark.createDataFrame(
            [(2000, "Aland", "b_all", "B", 3.0), (2000, "aland", "b_all", "B", 3.0),
             (2000, "Brava", "ghost", "G", 1.0)],
            "year int, state string, dominant_religion string, religion_class string, adherents double",
        ),
    )
    classes = spark.createDataFrame(
        [("a_x", "A", 1), ("b_all", "B", 2), ("c_all", "C", 3)], "religion string, religion_class string, ordinal int"
    )
    continents = spark.createDataFrame(
        [("aland", "Europe"), ("brava ", "Asia"), ("cora", "asia")], "entity string, continent string"
    )
    return history, feeds, classes, continents
