"""Star build on hand-built inputs and invariants on the source tables."""

from __future__ import annotations

from panelstar.plans import refresh, star as st
from tests.star_fixture import small_inputs


def test_panel_merge_semantics(spark):
    history, feeds, _, _ = small_inputs(spark)
    rows = st.merge_panel(history, feeds).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.entity, r.year), []).append(r)
    # The NULL year row is dropped; repeated feed keys multiply rows.
    assert len(rows) == 5 and len(by_key[("aland", 2000)]) == 2
    a = by_key[("aland", 2000)][0]
    assert sorted(r.gdp_per_capita for r in by_key[("aland", 2000)]) == [10.0, 11.0]
    assert a.mortality_rate == 0.0 and a.conflict_level == "Baixo" and a.dominant_religion == "b_all"
    a5 = by_key[("aland", 2005)][0]
    assert (a5.population, a5.urban_population, a5.rural_population, a5.growth_rate) == (500, 0, 0, 0.0)
    assert a5.mortality_rate is None and a5.dominant_religion == "nao_informado"
    b = by_key[("brava", 2000)][0]
    assert (b.conflict_level, b.life_expectancy, b.education_index, b.dominant_religion) == ("Alto", 70.0, 0.0, "ghost")


def test_dimensions_and_fact_keys(spark):
    history, feeds, classes, continents = small_inputs(spark)
    star = st.assemble_star(history, feeds, classes, continents)
    assert [tuple(r) for r in star.dim_time.orderBy("time_id").collect()] == [
        (1, 2000, 2000), (2, 2005, 2000), (3, 2016, 2010)]
    assert [tuple(r) for r in star.dim_location.orderBy("location_id").collect()] == [
        (1, "aland", "Europe"), (2, "brava", "desconhecido"), (3, "cora", "asia")]
    assert [tuple(r) for r in star.dim_religion.orderBy("religion_id").collect()] == [
        (1, "a_x", "A"), (2, "b_all", "B"), (3, "c_all", "C"), (4, "nao_informado", "Não Informado")]
    fact = star.fact.collect()
    assert len(fact) == 5
    assert all(r.time_id and r.location_id and r.religion_id and r.conflict_level for r in fact)
    brava = [r for r in fact if r.location_id == 2][0]
    assert brava.religion_id == 4  # "ghost" is not a listed category
    dup = refresh.primary_key_report(star).collect()
    assert [(r.table_name, r.key_text, r.rows) for r in dup] == [("fact", "1|1|2|Baixo", 2)]


def test_star_invariants_on_source_tables(spark, sf_small):
    star = st.star_from_sources(spark, sf_small)
    panel = st.indicator_panel(spark, sf_small)
    assert star.fact.count() == panel.count()
    for dim, key in ((star.dim_time, "time_id"), (star.dim_location, "location_id"),
                     (star.dim_religion, "religion_id")):
        ids = sorted(r[0] for r in dim.select(key).collect())
        assert ids == list(range(1, len(ids) + 1))
    orphans = {r.column_name: (r.orphan_rows, r.null_rows) for r in refresh.foreign_key_report(star).collect()}
    assert orphans == {"time_id": (0, 0), "location_id": (0, 0), "religion_id": (0, 0)}
    again = star.fact.repartition(3).groupBy("conflict_level").count()
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        tuple(r) for r in star.fact.groupBy("conflict_level").count().collect())


def test_star_is_stored_once_per_source_snapshot(spark, sf_small, scratch):
    import shutil

    sources = f"{scratch}/sources"
    for name in st.STAR_SOURCES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{sources}/{name}.parquet")
    first = st.star_from_sources(spark, sources)
    again = st.star_from_sources(spark, sources)
    # Unchanged sources: the second call reads the tables the first one stored.
    assert again.fact.inputFiles() == first.fact.inputFiles()
    built = st.build_star_from_sources(spark, sources, materialize=False)
    for stored, fresh in zip(first.tables().values(), built.tables().values()):
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)
    # A rewritten source gives a fresh build over the new rows.
    continents = spark.read.parquet(f"{sources}/area_continents.parquet")
    kept = continents.orderBy("entity").limit(continents.count() - 1)
    kept.write.parquet(f"{scratch}/continents_kept.parquet")
    shutil.rmtree(f"{sources}/area_continents.parquet")
    spark.read.parquet(f"{scratch}/continents_kept.parquet").write.parquet(f"{sources}/area_continents.parquet")
    changed = st.star_from_sources(spark, sources)
    assert changed.fact.inputFiles() != first.fact.inputFiles()
    expected = st.build_star_from_sources(spark, sources, materialize=False).dim_location
    assert sorted(map(tuple, changed.dim_location.collect())) == sorted(map(tuple, expected.collect()))
