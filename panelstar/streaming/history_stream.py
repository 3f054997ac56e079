"""Keep the population history current while crawled pages arrive.

The crawl log is read with Structured Streaming.  Each micro-batch is merged
into stored state tables with ``foreachBatch``:

``fetches``     latest usable fetch per URL (id and time)
``link_rows``   every link listing of the parsed index pages, per index URL
``area_rows``   typed history rows of every parsed page, per URL
``history``     the population history, per area name
``links``       the page of each area name that the history was made from

A page is parsed only when its chosen fetch changes, and only the rows of
changed keys are replaced, each table as a whole or not at all (see
``KeyedTable``).  Every step is a deterministic "newest wins" merge.  The
links and the fetches are stored last: until then a replayed micro-batch
finds the same pages and areas changed and redoes every step, so a stop
between two steps neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstar.functions.text import to_whole
from panelstar.operators.webtables import extract_page_nodes
from panelstar.plans import scrape
from panelstar.plans.scrape import DEFAULT_SITE, HISTORY_COLUMNS, SiteLayout
from panelstar.session import cut_lineage, output_root
from panelstar.sources.keyed import KeyedTable

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

#: Crawled pages, as stored, that are merged at once where many files wait.
BYTES_PER_BATCH = 1 << 30

FETCH_COLUMNS = "url string, page_id bigint, fetched_at timestamp"
LINK_COLUMNS = "src string, page_number int, table_pos int, row_pos int, country string, url string"
AREA_COLUMNS = (
    "url string, row_pos int, year int, population bigint, growth_rate double, "
    "urban_percent double, urban_population bigint, rural_population bigint"
)
HISTORY_TABLE_COLUMNS = (
    "country string, url string, row_pos int, year int, population bigint, growth_rate double, "
    "urban_percent double, urban_population bigint, rural_population bigint"
)


class HistoryStreamState:
    """The stored state tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, site: SiteLayout = DEFAULT_SITE):
        self.site = site

        def table(name: str, columns: str, key: str) -> KeyedTable:
            return KeyedTable(spark, f"{root.rstrip('/')}/{name}", columns, key, buckets)

        self.fetches = table("fetches", FETCH_COLUMNS, "url")
        self.link_rows = table("link_rows", LINK_COLUMNS, "src")
        self.area_rows = table("area_rows", AREA_COLUMNS, "url")
        self.history = table("history", HISTORY_TABLE_COLUMNS, "country")
        self.links = table("links", "country string, url string", "country")

    def read_history(self) -> DataFrame:
        return self.history.read().select(*HISTORY_COLUMNS)


def merge_batch(
    batch: DataFrame, state: HistoryStreamState, on_change: Callable[[DataFrame], None] | None = None
) -> None:
    """Merge one batch of crawled pages into the stored state tables.

    ``on_change`` is called with the area names (``country``) whose history was
    replaced, before the batch counts as merged; it may be called again for
    the same areas when a stopped batch is repeated.
    """
    site = state.site
    newest = scrape.latest_fetches(batch, with_html=True).select(
        "url", "page_id", "fetched_at", "html"
    )
    stored = state.fetches.read().select("url", F.col("page_id").alias("_sp"), F.col("fetched_at").alias("_sf"))
    newer = F.struct("fetched_at", "page_id") > F.struct("_sf", "_sp")
    changed = (
        newest.join(stored, "url", "left")
        .filter(F.col("_sp").isNull() | newer)
        .drop("_sp", "_sf")
    )
    changed = cut_lineage(changed)
    if changed.isEmpty():
        return
    nodes = cut_lineage(extract_page_nodes(changed.select("url", "html")))
    is_index = F.col("url").startswith(site.index_prefix)
    page_no = F.substr(F.col("url"), F.lit(len(site.index_prefix) + 1))
    index = (
        nodes.filter(is_index)
        .withColumn("page_number", to_whole(page_no, "int"))
        .withColumnRenamed("url", "src")
    )
    # A re-fetched index page replaces all of its earlier listings.
    listings = scrape.link_rows(index, site, carry=("src",))
    state.link_rows.replace(listings, changed.filter(is_index).select(F.col("url").alias("src")))

    area = scrape.annotate_history(nodes.filter(~is_index), ("url",), site)
    state.area_rows.replace(scrape.history_from_nodes(area, keys=("url", "row_pos")), changed.filter(~is_index))
    _refresh_history(state, changed.select("url"), on_change)
    state.fetches.replace(changed, changed)


def _refresh_history(
    state: HistoryStreamState, changed_urls: DataFrame, on_change: Callable[[DataFrame], None] | None
) -> None:
    """Replace the history of areas whose link moved or whose page changed."""
    links_now = cut_lineage(scrape.pick_last_links(state.link_rows.read()))
    links_before = state.links.read()
    moved = links_now.exceptAll(links_before).unionByName(links_before.exceptAll(links_now))
    via_page = links_now.join(changed_urls, "url", "left_semi")
    affected = moved.select("country").unionByName(via_page.select("country")).distinct()
    affected = cut_lineage(affected)
    links = links_now.join(affected, "country", "left_semi")
    state.history.replace(links.join(state.area_rows.read(), "url"), affected)
    if on_change is not None:
        on_change(affected)
    state.links.replace(links, affected)


def run_history_stream(
    spark: SparkSession,
    pages_path: str,
    state_root: str,
    checkpoint_location: str,
    files_per_batch: int = 1,
    buckets: int = 16,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the crawl log at ``pages_path`` into the stored history and return it.

    Runs until all currently available input is processed (``availableNow``);
    calling it again later processes only what arrived since.  A micro-batch
    takes ``files_per_batch`` files, or as many as ``bytes_per_batch`` allows
    where that is given.
    """
    state = HistoryStreamState(spark, state_root, buckets)
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(PAGES_SCHEMA).option(*limit)
    if pages_path.rstrip("/").endswith(".parquet"):
        # A single landed file: watch it through a glob on its folder.
        folder, name = pages_path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        pages_path = f"{folder}/{name[:-1]}[{name[-1]}]"
    stream = reader.parquet(pages_path)
    query = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: merge_batch(df, state))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.read_history()


def history_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the source folder's crawl log into the history kept under the output folder.

    Each source folder has its own state and streaming checkpoint there.
    Every merge rewrites parts of the stored tables, so files that wait are
    merged together: the merges grow with the bytes of the log, not its files.
    """
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    root = f"{output_root(spark)}/history_stream/{source}"
    return run_history_stream(
        spark,
        f"{source_dir.rstrip('/')}/scraped_pages.parquet",
        f"{root}/state",
        f"{root}/checkpoint",
        bytes_per_batch=BYTES_PER_BATCH,
    )
