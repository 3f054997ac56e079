"""Population tables taken from crawled web pages.

The crawl log (``scraped_pages``) may hold several fetches of one URL:
failed fetches, fetches repeated after a stopped crawl restarts, and later
copies with revised numbers.  Every job here first picks one usable fetch per
URL, then parses only the pages it needs:

* index pages give the area links and the population snapshot;
* area pages, reached through those links, give the yearly history.

Parsing is one ``mapInPandas`` pass per page set; table, header and cell
selection are window and column expressions partitioned by page, so a page's
work never leaves one task and no page is parsed twice within a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.functions.text import (
    parse_grouped_whole,
    parse_percent,
    to_whole,
    trim_ws,
)
from panelstar.operators.webtables import extract_page_nodes
from panelstar.session import cut_lineage, output_root, tables_per_snapshot
from panelstar.sources.tables import read_source


@dataclass(frozen=True)
class SiteLayout:
    """Where things are on the crawled site; defaults describe the population site."""

    base_url: str = "https://popstats.example"
    index_prefix: str = "https://popstats.example/world-population/population-by-country/?page="
    link_table_id: str = "example2"
    snapshot_header_words: tuple[str, ...] = ("2024", "Population")
    snapshot_country: str = "Country (or dependency)"
    snapshot_population: str = "Population (2024)"
    snapshot_growth: str = "Yearly Change"
    snapshot_urban_percent: str = "Urban Pop %"
    history_heading_words: tuple[str, ...] = ("Population of", "historical")
    history_table_class: str = "table-list"
    history_year: int = 2024


DEFAULT_SITE = SiteLayout()

HISTORY_COLUMNS = (
    "country",
    "year",
    "population",
    "growth_rate",
    "urban_percent",
    "urban_population",
    "rural_population",
)


# ---------------------------------------------------------------- fetches


PARSE_TASKS_CONF = "panelstar.parse.tasks"


def parse_tasks(spark: SparkSession) -> int:
    """Tasks for the page parse: ``panelstar.parse.tasks`` or the shuffle partition count."""
    value = spark.conf.get(PARSE_TASKS_CONF, None)
    if value:
        return int(value)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def usable() -> Column:
    """Whether a fetch brought a page."""
    return (
        (F.col("http_status") == 200)
        & F.col("html").isNotNull()
        & ~F.col("html").rlike(r"(?U)^\s*$")
    )


def latest_fetches(pages: DataFrame, with_html: bool = False) -> DataFrame:
    """One row per URL with a usable fetch: its latest usable fetch and fetch counts.

    Latest means largest ``fetched_at``, ties to the larger ``page_id``.  The
    pick is a ``max_by`` aggregate with a partial step per task, so each task
    forwards at most one candidate per URL to the shuffle, however often a
    URL was fetched.
    """
    is_usable = usable()
    picked = ["page_id", "fetched_at"] + (["html"] if with_html else [])
    agg = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(is_usable).alias("usable_fetches"),
        F.max_by(
            F.struct(*picked), F.when(is_usable, F.struct("fetched_at", "page_id"))
        ).alias("_pick"),
    )
    out = agg.filter(F.col("usable_fetches") > 0).select(
        "url",
        *[F.col(f"_pick.{c}").alias(c) for c in picked],
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("usable_fetches").cast("bigint").alias("usable_fetches"),
    )
    if with_html:
        # Page bodies feed the Python parser next.  After the aggregate each
        # URL is one row; spreading them by a hash of the URL over an explicit
        # number of tasks keeps the parse parallel, where adaptive execution
        # would coalesce the small compressed bodies into a few tasks.  (A
        # plain repartition on ``url`` would be dropped as redundant.)
        out = out.repartition(parse_tasks(pages.sparkSession), F.xxhash64("url"))
    return out


def chosen_pages(pages: DataFrame) -> DataFrame:
    """``url, page_id, html`` of the fetch chosen for every URL."""
    return latest_fetches(pages, with_html=True).select("url", "page_id", "html")


def table_rows(pages: DataFrame) -> DataFrame:
    """Every table row of the chosen pages as ordered text cells."""
    nodes = extract_page_nodes(chosen_pages(pages).select("url", "html"))
    return nodes.filter(F.col("kind") == "row").select(
        "url", "table_pos", "table_id", "classes", "row_pos", "cells"
    )


# ---------------------------------------------------------------- index pages


def index_nodes(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Parsed nodes of the chosen index pages, with their page number."""
    chosen = chosen_pages(pages).filter(F.col("url").startswith(site.index_prefix))
    nodes = extract_page_nodes(chosen.select("url", "html"))
    page_no = F.substr(F.col("url"), F.lit(len(site.index_prefix) + 1))
    return nodes.withColumn("page_number", to_whole(page_no, "int"))


def links_from_index(nodes: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Area name to absolute page URL, the last listing of a name winning.

    Body rows of the link table with at least two ``td`` cells contribute
    the first link of their second ``td`` cell.
    """
    return pick_last_links(link_rows(nodes, site))


def link_rows(
    nodes: DataFrame, site: SiteLayout = DEFAULT_SITE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every link listing of the index: position, area name and absolute URL.

    ``carry`` names node columns to keep on each listing.
    """
    rows = nodes.filter(
        (F.col("kind") == "row")
        & (F.col("table_id") == site.link_table_id)
        & (F.col("section") == "tbody")
    )
    tds = F.filter(
        F.arrays_zip("cell_tags", "link_texts", "link_hrefs"), lambda c: c["cell_tags"] == "td"
    )
    second = F.try_element_at(tds, F.lit(2))
    return rows.select(
        *carry,
        "page_number",
        "table_pos",
        "row_pos",
        trim_ws(second["link_texts"]).alias("country"),
        F.concat(F.lit(site.base_url), trim_ws(second["link_hrefs"])).alias("url"),
    ).filter(F.col("url").isNotNull() & F.col("country").isNotNull())


def pick_last_links(rows: DataFrame) -> DataFrame:
    """One URL per area name: the last listing (page number, then table and row)."""
    order = F.struct(
        F.coalesce(F.col("page_number"), F.lit(-(1 << 31))), "table_pos", "row_pos"
    )
    return rows.groupBy("country").agg(F.max_by("url", order).alias("url"))


def country_links(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Area links of the paginated index."""
    return links_from_index(index_nodes(pages, site), site)


def _header_position(headers: Column, name: str) -> Column:
    return F.array_position(headers, F.lit(name)).cast("int")


def _cell_at(cells: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(cells, pos))


def snapshot_rows(nodes: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Body rows of each index page's snapshot table, with their raw cells.

    The snapshot table is the first table with a header cell that holds every
    word of ``snapshot_header_words``.  Header cells are ``th`` cells and those
    of a table's first row, so a header may follow a row of group titles.
    """
    page = Window.partitionBy("url")
    cells = F.arrays_zip("cells", "cell_tags")
    words = F.array(*[F.lit(w) for w in site.snapshot_header_words])
    is_header = F.exists(
        cells,
        lambda c: ((c["cell_tags"] == "th") | (F.col("row_pos") == 1))
        & F.forall(words, lambda w: c["cells"].contains(w)),
    )
    header = F.when((F.col("kind") == "row") & is_header, F.struct("table_pos", "row_pos", "cells"))
    headed = nodes.withColumn("_header", F.min(header).over(page))
    in_table = headed.filter(
        (F.col("kind") == "row") & (F.col("table_pos") == F.col("_header.table_pos"))
    ).withColumn("_headers", F.col("_header.cells"))
    body = in_table.filter(F.col("section") == "tbody")
    body = body.withColumn(
        "body_pos", F.row_number().over(Window.partitionBy("url", "table_pos").orderBy("row_pos"))
    )
    h = F.col("_headers")
    return body.select(
        "url",
        "page_number",
        "body_pos",
        _cell_at(F.col("cells"), _header_position(h, site.snapshot_country)).alias("_country"),
        _cell_at(F.col("cells"), _header_position(h, site.snapshot_population)).alias("_population"),
        _cell_at(F.col("cells"), _header_position(h, site.snapshot_growth)).alias("_growth"),
        _cell_at(F.col("cells"), _header_position(h, site.snapshot_urban_percent)).alias("_urban"),
    )


def _population_digits(raw: Column) -> Column:
    return F.translate(trim_ws(raw), ",", "")


def split_by_share(total: Column, percent: Column) -> tuple[Column, Column]:
    """Urban and rural parts of ``total`` for an urban share in percent.

    Urban is ``total * percent / 100`` rounded half to even; rural the rest.
    Both are NULL when the share is.
    """
    urban = F.bround(total * percent / F.lit(100.0), 0).cast("bigint")
    return urban, total - urban


def snapshot_from_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Typed population snapshot of the index rows whose population is readable."""
    digits = _population_digits(F.col("_population"))
    typed = rows.filter(digits.rlike(r"^[0-9]+$")).select(
        trim_ws(F.col("_country")).alias("country"),
        digits.try_cast("bigint").alias("population"),
        parse_percent(F.col("_growth")).alias("growth_rate"),
        parse_percent(F.col("_urban")).alias("urban_percent"),
    )
    urban, rural = split_by_share(F.col("population"), F.col("urban_percent"))
    typed = typed.withColumn("urban_population", urban).withColumn("rural_population", rural)
    return typed.join(links.withColumnRenamed("url", "country_url"), "country", "left").select(
        "country",
        "population",
        "growth_rate",
        "urban_percent",
        "urban_population",
        "rural_population",
        "country_url",
    )


def snapshot_rejects_from_rows(rows: DataFrame) -> DataFrame:
    """Index rows whose population cell is not a whole number."""
    digits = _population_digits(F.col("_population"))
    bad = ~F.coalesce(digits.rlike(r"^[0-9]+$"), F.lit(False))
    return rows.filter(bad).select(
        "url",
        F.col("body_pos").cast("int").alias("row_pos"),
        trim_ws(F.col("_country")).alias("country"),
        trim_ws(F.col("_population")).alias("raw_population"),
    )


# ---------------------------------------------------------------- area pages


def assign_header_roles(headers: Column) -> Column:
    """Positions (1-based, 0 when absent) of the five history roles in ``headers``.

    Headers are walked left to right, lower-cased; each takes the first role,
    in the order year, population, growth, urban percent, urban population,
    that is still free and whose keyword rule it meets.
    """
    roles = ("year", "population", "growth", "urban_percent", "urban_population")

    def step(taken: Column, h: Column) -> Column:
        urban, percent, population = h.contains("urban"), h.contains("%"), h.contains("population")
        rules = (
            h.contains("year"),
            population & ~urban & ~h.contains("world"),
            h.contains("change") & percent,
            urban & percent,
            urban & population & ~percent,
        )
        role = F.lit("")
        for name, rule in reversed(list(zip(roles, rules, strict=True))):
            role = F.when(rule & ~F.array_contains(taken, name), name).otherwise(role)
        return F.array_append(taken, role)

    def positions(taken: Column) -> Column:
        return F.struct(*[F.array_position(taken, x).cast("int").alias(x) for x in roles])

    # Each header is lower-cased once, and its role is worked out once.
    return F.aggregate(F.transform(headers, F.lower), F.array().cast("array<string>"), step, positions)


#: What the history and its rejected links need of a page's nodes.
HISTORY_NODE_COLUMNS = (
    "country", "url", "kind", "table_pos", "section", "cells", "_heading", "_table", "_roles",
)


def area_nodes(pages: DataFrame, links: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Parsed nodes of every linked area page, annotated with the history table.

    A link whose page has no chosen fetch is absent.  See ``annotate_history``.
    """
    chosen = chosen_pages(pages).join(links, "url")
    nodes = extract_page_nodes(chosen.select("country", "url", "html"))
    return annotate_history(nodes, ("country", "url"), site)


def annotate_history(
    nodes: DataFrame, page_keys: tuple[str, ...], site: SiteLayout = DEFAULT_SITE
) -> DataFrame:
    """Mark each page's history table on its parsed nodes.

    Adds, per page (``page_keys``): ``_heading`` the document position of the
    first matching h2, ``_table`` the table position of the first
    history-class table after it, ``_headers`` that table's first-row cells
    and ``_roles`` the role positions.  All windows share one partitioning
    by page, so a page's nodes are shuffled once and never leave one task.
    """
    page = Window.partitionBy(*page_keys)
    heading_match = F.col("kind") == "heading"
    for w in site.history_heading_words:
        heading_match = heading_match & F.col("heading").contains(w)
    nodes = nodes.withColumn("_heading", F.min(F.when(heading_match, F.col("doc_pos"))).over(page))
    table_match = (
        (F.col("kind") == "table")
        & F.array_contains(F.col("classes"), site.history_table_class)
        & (F.col("doc_pos") > F.col("_heading"))
    )
    nodes = nodes.withColumn("_table", F.min(F.when(table_match, F.col("table_pos"))).over(page))
    header_row = (
        (F.col("kind") == "row") & (F.col("table_pos") == F.col("_table")) & (F.col("row_pos") == 1)
    )
    # Roles are worked out on the header row alone and then spread over the page.
    return nodes.withColumn(
        "_headers", F.first(F.when(header_row, F.col("cells")), ignorenulls=True).over(page)
    ).withColumn(
        "_roles",
        F.first(F.when(header_row, assign_header_roles(F.col("cells"))), ignorenulls=True).over(page),
    )


def roles_from_nodes(nodes: DataFrame) -> DataFrame:
    """One row per area page with a history table: the header text of each role."""
    h = F.col("_headers")
    r = F.col("_roles")
    pages = nodes.filter(F.col("_table").isNotNull() & (F.col("kind") == "table")).filter(
        F.col("table_pos") == F.col("_table")
    )
    return pages.select(
        "url",
        "country",
        _cell_at(h, r["year"]).alias("year_column"),
        _cell_at(h, r["population"]).alias("population_column"),
        _cell_at(h, r["growth"]).alias("growth_column"),
        _cell_at(h, r["urban_percent"]).alias("urban_percent_column"),
        _cell_at(h, r["urban_population"]).alias("urban_population_column"),
    )


def history_from_nodes(nodes: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Typed history rows: the body rows of each page's history table."""
    body = nodes.filter(
        (F.col("kind") == "row")
        & (F.col("table_pos") == F.col("_table"))
        & (F.col("section") == "tbody")
    )
    cells, r = F.col("cells"), F.col("_roles")
    population = parse_grouped_whole(_cell_at(cells, r["population"]))
    urban = parse_grouped_whole(_cell_at(cells, r["urban_population"]))
    return body.select(
        *keys,
        to_whole(_cell_at(cells, r["year"]), "int").alias("year"),
        population.alias("population"),
        parse_percent(_cell_at(cells, r["growth"])).alias("growth_rate"),
        parse_percent(_cell_at(cells, r["urban_percent"])).alias("urban_percent"),
        urban.alias("urban_population"),
        (population - urban).alias("rural_population"),
    )


def history_status(nodes: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links that yield no history rows, with the reason."""
    per_page = nodes.groupBy("country", "url").agg(
        F.max(F.col("_heading").isNotNull()).alias("has_heading"),
        F.max(F.col("_table").isNotNull()).alias("has_table"),
        F.count_if(
            (F.col("kind") == "row")
            & (F.col("table_pos") == F.col("_table"))
            & (F.col("section") == "tbody")
        ).alias("body_rows"),
        F.max(F.col("kind") == "error").alias("has_error"),
    )
    fetched = latest_fetches(pages).select("url", F.lit(True).alias("has_fetch"))
    status = links.join(fetched, "url", "left").join(per_page, ["country", "url"], "left")
    reason = (
        F.when(F.col("has_fetch").isNull(), "no usable fetch of the page")
        .when(F.coalesce(F.col("has_error"), F.lit(False)), "page could not be parsed")
        .when(~F.coalesce(F.col("has_heading"), F.lit(False)), "no history heading on the page")
        .when(~F.coalesce(F.col("has_table"), F.lit(False)), "no history table after the heading")
        .when(F.coalesce(F.col("body_rows"), F.lit(0)) == 0, "history table has no body rows")
    )
    return status.select("country", "url", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- jobs


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "scraped_pages")


def page_latest_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged fetch table (one usable fetch per URL) and return it."""
    path = f"{output_root(spark)}/page_latest_fetch"
    latest_fetches(_pages(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def html_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All table rows of the chosen fetches."""
    return table_rows(_pages(spark, source_dir))


def links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area name to page URL from the paginated index."""
    return country_links(_pages(spark, source_dir))


def snapshot(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> tuple[DataFrame, DataFrame]:
    """The population snapshot and its rejected rows, from one parse of the index."""
    nodes = cut_lineage(index_nodes(pages, site))
    rows = snapshot_rows(nodes, site)
    return snapshot_from_rows(rows, links_from_index(nodes, site)), snapshot_rejects_from_rows(rows)


def population_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the snapshot and its rejects; return the stored snapshot."""
    root = output_root(spark)
    snap, rejects = snapshot(_pages(spark, source_dir))
    snap.write.mode("overwrite").parquet(f"{root}/population_snapshot")
    rejects.write.mode("overwrite").parquet(f"{root}/snapshot_rejects")
    return spark.read.parquet(f"{root}/population_snapshot")


def snapshot_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index rows whose population cannot be read."""
    nodes = index_nodes(_pages(spark, source_dir))
    return snapshot_rejects_from_rows(snapshot_rows(nodes))


def header_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header chosen for each history role on every linked area page."""
    pages = _pages(spark, source_dir)
    return roles_from_nodes(area_nodes(pages, country_links(pages)))


def history(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Lazy population history of all linked area pages."""
    return history_from_nodes(area_nodes(pages, country_links(pages, site), site))


def history_with_rejects(
    pages: DataFrame, site: SiteLayout = DEFAULT_SITE
) -> tuple[DataFrame, DataFrame]:
    """History and rejected links from one parse of the area pages."""
    links_df = cut_lineage(country_links(pages, site))
    nodes = cut_lineage(area_nodes(pages, links_df, site).select(*HISTORY_NODE_COLUMNS))
    return history_from_nodes(nodes), history_status(nodes, links_df, pages)


def write_history(
    spark: SparkSession, pages: DataFrame, history_path: str, rejects_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the history and its rejects (full refresh) and return the stored tables.

    Both outputs are deterministic functions of the crawl log, so a rerun
    after a stop rewrites the same tables.
    """
    hist, rejects = history_with_rejects(pages)
    hist.write.mode("overwrite").parquet(history_path)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(history_path), spark.read.parquet(rejects_path)


def stored_history(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """History and rejected links of the current crawl log, extracted once per snapshot.

    Coverage, spelling, growth and snapshot checks, the panel and the star
    all start from the history; storing it per snapshot of the crawl log
    (``tables_per_snapshot``) parses the pages once for all of them.
    """
    tables = tables_per_snapshot(
        spark,
        source_dir,
        ("scraped_pages",),
        "history",
        lambda: dict(zip(("history", "history_rejects"), history_with_rejects(_pages(spark, source_dir)))),
    )
    return tables["history"], tables["history_rejects"]


def population_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the population history and its rejects; return the written history."""
    root = output_root(spark)
    hist, rejects = stored_history(spark, source_dir)
    hist.write.mode("overwrite").parquet(f"{root}/population_history")
    rejects.write.mode("overwrite").parquet(f"{root}/history_rejects")
    return spark.read.parquet(f"{root}/population_history")


def history_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links that yield no history rows."""
    return stored_history(spark, source_dir)[1]


def compare_snapshot_history(
    snap: DataFrame, hist: DataFrame, year: int = DEFAULT_SITE.history_year
) -> DataFrame:
    """Index population of each area against its own history row for ``year``."""
    h = hist.filter(F.col("year") == year).select(
        "country", F.col("population").alias("history_population")
    )
    diff = F.col("snapshot_population") - F.col("history_population")
    return (
        snap.select("country", F.col("population").alias("snapshot_population"))
        .join(h, "country")
        .select(
            "country",
            "snapshot_population",
            "history_population",
            diff.alias("difference"),
            F.when(
                F.col("history_population") != 0,
                diff.cast("double") / F.col("history_population").cast("double"),
            ).alias("relative_difference"),
        )
    )


def snapshot_history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot against history for the snapshot year."""
    snap, _ = snapshot(_pages(spark, source_dir))
    return compare_snapshot_history(snap, stored_history(spark, source_dir)[0])


PAGE_LATEST_FETCH_SQL = """
WITH p AS (
  SELECT *, (http_status = 200 AND html IS NOT NULL
             AND NOT regexp_full_match(html, '\\s*')) AS usable
  FROM scraped_pages
), ranked AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM p WHERE usable
), counts AS (
  SELECT url, count(*) AS fetches, count(*) FILTER (WHERE usable) AS usable_fetches
  FROM p GROUP BY url
)
SELECT r.url, r.page_id, r.fetched_at, c.fetches, c.usable_fetches
FROM ranked r JOIN counts c ON r.url = c.url WHERE r.rn = 1
"""
