"""HTML table extraction against hand-written pages."""

from __future__ import annotations

import pandas as pd

from panelstar.operators import webtables
from panelstar.operators.webtables import extract_page_nodes, scan_page


def test_omitted_end_tags_entities_and_spaces():
    html = (
        "<table id='t' class='a  b'><tr><th>H&amp;1<th>H 2"
        "<tr><td>x <b>y</b>\n z<td>2</table>"
        "<h2>Head <i>two</i></h2><table><tbody><tr><td>only</td></tr></tbody></table>"
    )
    nodes = scan_page(html)
    rows = [n for n in nodes if n[0] == "row"]
    assert [(n[2], n[5], n[7]) for n in rows] == [
        (1, 1, ["H&1", "H 2"]),
        (1, 2, ["x y z", "2"]),
        (2, 1, ["only"]),
    ]
    table1 = [n for n in nodes if n[0] == "table"][0]
    assert table1[3] == "t" and table1[4] == ["a", "b"]
    heading = [n for n in nodes if n[0] == "heading"][0]
    assert heading[11] == "Head two"
    # Tables and headings share one document-order counter.
    assert [n[1] for n in nodes if n[0] in ("table", "heading")] == [1, 2, 3]


def test_nested_table_rows_belong_to_the_inner_table_and_its_text_to_both():
    html = "<table><tr><td>a<table><tr><td>in</td></tr></table>b</td><td>c</td></tr></table>"
    rows = [(n[2], n[7]) for n in scan_page(html) if n[0] == "row"]
    assert sorted(rows) == [(1, ["ainb", "c"]), (2, ["in"])]


def test_cells_of_plain_text_are_read_in_one_go(monkeypatch):
    tags, one_by_one = [], webtables.HTMLParser.parse_starttag

    def note(self, i):
        tags.append(i)
        return one_by_one(self, i)

    monkeypatch.setattr(webtables.HTMLParser, "parse_starttag", note)
    row = "<tr><th>a</th><td> b\u00a0 c </td><td></td><td>x &lt; y</td><td>1<br>2</td><TD>z</TD></tr>"
    rows = [n for n in scan_page(f"<table>{row * 50}</table>") if n[0] == "row"]
    assert [r[7] for r in rows] == [["a", "b c", "", "x < y", "12", "z"]] * 50
    assert [r[8] for r in rows] == [["th", "td", "td", "td", "td", "td"]] * 50
    # The table, and in each row the row itself, three cells that hold more or are written otherwise, and a break.
    assert len(tags) == 1 + 50 * 5


def test_links_sections_and_empty_pages():
    html = "<table><thead><tr><th>n</th></tr></thead><tbody><tr><td>1</td><td><a name=x>no</a>" \
           "<a href=' /p '>\n Name </a></td></tr></tbody></table>"
    rows = [n for n in scan_page(html) if n[0] == "row"]
    assert [r[6] for r in rows] == ["thead", "tbody"]
    assert rows[1][9] == [None, "\n Name "] and rows[1][10] == [None, " /p "]
    assert scan_page(None) == [] and scan_page("<p>no tables</p>") == []


def test_extract_page_nodes_carries_keys(spark):
    pages = spark.createDataFrame(
        [("u1", "<table><tr><td>a</td></tr></table>"), ("u2", None), ("u3", "<p>x</p>")],
        "url string, html string",
    )
    got = [(r.url, r.kind, r.cells) for r in extract_page_nodes(pages).collect()]
    assert sorted(got, key=str) == [("u1", "row", ["a"]), ("u1", "table", None)]


def test_a_task_hands_on_the_nodes_of_a_few_pages_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(webtables, "NODES_AT_ONCE", 10)
    sizes = []

    class Pages:
        columns, schema = ["url", "html"], spark.createDataFrame([], "url string, html string").schema

        def mapInPandas(self, parse, schema):
            batch = pd.DataFrame({"url": "u", "html": ["<table><tr><td>a</td></tr></table>"] * 50})
            sizes.extend(len(x) for x in parse(iter([batch])))

    extract_page_nodes(Pages())
    assert sum(sizes) == 100 and max(sizes) == 10


def test_rows_of_plain_text_are_read_in_one_go(monkeypatch):
    read = []
    start = webtables._PageScanner.handle_starttag
    monkeypatch.setattr(
        webtables._PageScanner, "handle_starttag", lambda self, tag, attrs: (read.append(tag), start(self, tag, attrs))
    )
    nodes = scan_page("<table><tr> <th>a  b</th>\n<td></td></tr><tr><td>c &amp; d</td></tr></table>")
    assert [(n[5], n[6], n[7], n[8]) for n in nodes if n[0] == "row"] == [
        (1, "tbody", ["a b", ""], ["th", "td"]),
        (2, "tbody", ["c & d"], ["td"]),
    ]
    assert read == ["table", "tr", "td"]
