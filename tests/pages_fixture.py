"""Crawled pages invented for the tests, in the shapes of the population site."""

from __future__ import annotations

import datetime as dt

BASE = "https://popstats.example"
INDEX = BASE + "/world-population/population-by-country/?page="


def area_url(slug: str) -> str:
    return f"{BASE}/world-population/{slug}-population/"


def index_page(rows: list[tuple[str, str | None, str]]) -> str:
    """Index page: a summary table, then the link table (name, href or None, population)."""
    body = []
    for i, (name, href, pop) in enumerate(rows, start=1):
        cell = f'<a href="{href}">\n{name} </a>' if href is not None else name
        body.append(
            f"<tr><td>{i}</td><td>{cell}</td><td>{pop}</td><td>1.5 %</td><td>10</td>"
            f"<td>36 %</td></tr>"
        )
    return (
        "<html><body><table class='summary'><thead><tr><th>Region</th><th>Population</th></tr>"
        "</thead><tbody><tr><td>All</td><td>x</td></tr></tbody></table>"
        '<table id="example2" class="table"><thead><tr><th>#</th><th>Country (or dependency)</th>'
        "<th>Population (2024)</th><th>Yearly Change</th><th>Net Change</th><th>Urban Pop %</th>"
        "</tr></thead><tbody>" + "".join(body) + "</tbody></table></body></html>"
    )


def area_page(name: str, rows: list[tuple], headers=None, heading=True, close_cells=True) -> str:
    """Area page: a decoy table, the history heading and table, then a forecast table."""
    headers = headers or ["Year", "Population", "Yearly % Change", "Yearly Change",
                          "Urban Pop %", "Urban Population", "World Population"]
    end_td = "</td>" if close_cells else ""
    end_tr = "</tr>" if close_cells else ""
    body = "".join(
        "<tr>" + "".join(f"<td>{c}{end_td}" for c in r) + end_tr for r in rows
    )
    head = "".join(f"<th>{h}</th>" for h in headers)
    title = f"<h2>Population of {name} (2025 and historical)</h2>" if heading else "<h2>About</h2>"
    return (
        "<html><body><h3>Main cities</h3><table class='table-list'><tr><td>City</td></tr></table>"
        f"<h2>Population of {name} forecast</h2>{title}"
        f"<div><table class='table table-list'><thead><tr>{head}</tr></thead>"
        f"<tbody>{body}</tbody></table></div>"
        "<h2>Forecast</h2><table class='table-list'><thead><tr><th>Year</th></tr></thead>"
        "<tbody><tr><td>2030</td></tr></tbody></table></body></html>"
    )


def crawl_rows() -> list[tuple]:
    t0 = dt.datetime(2025, 2, 25, 18, 0, tzinfo=dt.timezone.utc)

    def at(minutes: int) -> dt.datetime:
        return t0 + dt.timedelta(minutes=minutes)

    index1 = index_page([
        ("Alfa &amp; Co", " /world-population/alfa-population/", "1,000"),
        ("Bravo", "/world-population/bravo-old-population/", "2,000"),
        ("Nolink", None, "5"),
        ("Charlie", "/world-population/charlie-population/", "N.A."),
    ])
    index2 = index_page([
        ("Bravo", "/world-population/bravo-population/", "2,500"),
        ("Delta", "/world-population/delta-population/", "700"),
        ("Echo", "/world-population/echo-population/", "800"),
    ])
    alfa_old = area_page("Alfa", [("2024", "9", "1 %", "1", "50 %", "4", "x")])
    alfa = area_page("Alfa", [
        ("2024", "1,001", "1.10 %", "5", "50.0 %", "500", "8,000"),
        ("2023", "990", "N.A.", "5", "N.A.", "N.A.", "8,000"),
        ("N.A.", "1 234", "-0.5 %", "5", "40 %", "-3", "8,000"),
    ], close_cells=False)
    bravo = area_page("Bravo", [("2 %", "2024", "2,400", "10 %", "240")],
                      headers=["Yearly % Change", "Year", "Population", "Urban Pop %",
                               "Urban Population"])
    delta = area_page("Delta", [("2024", "700", "1 %", "1", "1 %", "7", "1")], heading=False)
    return [
        (1, INDEX + "1", at(0), 200, index1),
        (2, INDEX + "2", at(1), 200, index2),
        (3, area_url("alfa"), at(5), 200, alfa_old),
        (4, area_url("alfa"), at(30), 200, alfa),
        (5, area_url("alfa"), at(40), 503, None),
        (6, area_url("bravo"), at(6), 200, bravo),
        (7, area_url("delta"), at(7), 200, delta),
        (8, area_url("echo"), at(8), 404, "Not found"),
        (9, area_url("echo"), at(9), 200, "  \n "),
        (10, area_url("bravo-old"), at(2), 200, bravo),
    ]


SCHEMA = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
