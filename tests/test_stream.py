"""Streaming history equals the batch history, across batches and a restart."""

from __future__ import annotations

import os
import time

import pytest

from panelstar.plans import scrape
from panelstar.sources.keyed import KeyedTable
from panelstar.streaming import history_stream
from panelstar.streaming.history_stream import run_history_stream
from tests.pages_fixture import SCHEMA, crawl_rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    # The file source takes files in modification order; keep landings apart.
    time.sleep(1.1)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [str(x) for x in r])


def test_stream_matches_batch_after_restart(spark, scratch):
    rows = {r[0]: r for r in crawl_rows()}
    inbox = os.path.join(scratch, "inbox")
    # Area pages before the index, the newest Alfa fetch before the older one.
    batches = [[rows[4], rows[6]], [rows[3], rows[2]], [rows[1], rows[5], rows[7]], [rows[8], rows[9], rows[10]]]
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    for i, b in enumerate(batches[:2]):
        _land(spark, b, inbox, f"part{i}")
    first = run_history_stream(spark, inbox + "/*", state, ckpt).collect()
    partial = scrape.history(spark.createDataFrame(batches[0] + batches[1], SCHEMA)).collect()
    assert _sorted(first) == _sorted(partial)
    for i, b in enumerate(batches[2:], start=2):
        _land(spark, b, inbox, f"part{i}")
    final = run_history_stream(spark, inbox + "/*", state, ckpt).collect()
    whole = scrape.history(spark.createDataFrame(list(rows.values()), SCHEMA)).collect()
    assert _sorted(final) == _sorted(whole)
    again = run_history_stream(spark, inbox + "/*", state, ckpt).collect()
    assert _sorted(again) == _sorted(whole)


def test_waiting_files_are_merged_together(spark, scratch, monkeypatch):
    rows = crawl_rows()
    folder = os.path.join(scratch, "source")
    for part in (rows[:3], rows[3:6], rows[6:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/scraped_pages.parquet")
    merged, merge = [], history_stream.merge_batch
    monkeypatch.setattr(history_stream, "merge_batch", lambda *args: merged.append(merge(*args)))
    got = history_stream.history_stream(spark, folder).collect()
    assert _sorted(got) == _sorted(scrape.history(spark.createDataFrame(rows, SCHEMA)).collect())
    assert len(merged) == 1


@pytest.mark.parametrize("writes", [1, 3, 4])
def test_batch_stopped_between_writes_is_made_up_for(spark, scratch, monkeypatch, writes):
    rows = crawl_rows()
    batch = spark.createDataFrame(rows, SCHEMA)
    state = history_stream.HistoryStreamState(spark, os.path.join(scratch, "state"), buckets=2)
    replace, done, told = KeyedTable.replace, [], []

    def stopping(table, *args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        replace(table, *args)
        done.append(table)

    def note(areas):
        told.append({r.country for r in areas.collect()})

    monkeypatch.setattr(KeyedTable, "replace", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        history_stream.merge_batch(batch, state, note)
    monkeypatch.setattr(KeyedTable, "replace", replace)
    history_stream.merge_batch(batch, state, note)
    assert _sorted(state.read_history().collect()) == _sorted(scrape.history(batch).collect())
    assert told[-1] >= {"Alfa & Co", "Bravo"}
    history_stream.merge_batch(batch, state, note)
    assert len(told) == (2 if writes > 2 else 1)


def test_keyed_table_replaces_keys_as_a_whole_or_not_at_all(spark, scratch, monkeypatch):
    columns = "k string, v int"
    table = KeyedTable(spark, f"{scratch}/table", columns, "k", buckets=2)

    def frame(*rows):
        return spark.createDataFrame(list(rows), columns)

    assert table.read().count() == 0
    table.replace(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4)), frame(("a", 0), ("b", 0), ("c", 0)))
    before = table.read()
    table.replace(frame(("a", 5)), frame(("a", 0), ("c", 0), ("unknown", 0)))
    assert _sorted(table.read().collect()) == [("a", 5), ("b", 3)]
    # Whoever began to read earlier keeps the rows of that time.
    assert before.count() == 4
    # A stop after the rows are written, but before they count.
    monkeypatch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
    keys = before.select("k").distinct()
    with pytest.raises(ZeroDivisionError):
        table.replace(before, keys)
    monkeypatch.undo()
    assert _sorted(table.read().collect()) == [("a", 5), ("b", 3)]
    table.replace(frame(), keys)
    assert table.read().count() == 0
