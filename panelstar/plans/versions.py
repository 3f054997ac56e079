"""Every published version of the yearly figures, with the time in which it was valid.

Pages are revised now and then. The population history keeps a page's latest figures only; here each
figure keeps the fetches between which it stood on the page, so earlier reports can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.operators.webtables import extract_page_nodes
from panelstar.plans import scrape
from panelstar.plans.scrape import DEFAULT_SITE, SiteLayout
from panelstar.session import cut_lineage
from panelstar.sources.tables import read_source

FIGURES = ("population", "growth_rate", "urban_percent", "urban_population", "rural_population")


def usable_fetches(pages: DataFrame) -> DataFrame:
    """``url``, ``page_id``, ``fetched_at`` of each usable fetch, and when the url's fetches before and after were.

    Of fetches at the same time only the one with the largest page_id counts.
    """
    once = pages.where(scrape.usable()).groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    return once.select(
        "url",
        "page_id",
        "fetched_at",
        F.lag("fetched_at").over(by_time).alias("before"),
        F.lead("fetched_at").over(by_time).alias("after"),
    )


def fetched_figures(pages: DataFrame, fetches: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """``country``, ``page_id``, ``year`` and ``figures`` that each fetch of a linked page gives.

    ``figures`` lists the rows of the year; a page normally has one.
    """
    bodies = pages.select("page_id", "html").join(fetches.select("country", "page_id"), "page_id")
    # Parsing takes far longer than reading, so it gets tasks of its own.
    bodies = bodies.repartition(scrape.parse_tasks(pages.sparkSession), "page_id", "country")
    nodes = scrape.annotate_history(extract_page_nodes(bodies), ("page_id", "country"), site)
    rows = scrape.history_from_nodes(nodes, keys=("country", "page_id", "row_pos")).where("year is not null")
    listed = F.sort_array(F.collect_list(F.struct("row_pos", F.struct(*FIGURES).alias("figures"))))
    return rows.groupBy("page_id", "country", "year").agg(listed["figures"].alias("figures"))


def versions(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """One row per version of an area's figures for a year, from ``valid_from`` until ``valid_to``.

    A version ends with the url's next usable fetch that lacks the year or gives another figure, and
    is still valid if there is none. Failed and empty fetches end nothing.
    """
    links = scrape.country_links(pages, site)
    fetches = cut_lineage(usable_fetches(pages).join(links, "url").drop("url"))
    given = fetched_figures(pages, fetches, site).join(fetches, ["page_id", "country"])
    year = Window.partitionBy("country", "year").orderBy("fetched_at")

    def continues(neighbour, when: str):
        same = neighbour("figures").over(year).eqNullSafe(F.col("figures"))
        return F.coalesce((neighbour("fetched_at").over(year) == F.col(when)) & same, F.lit(False))

    marked = given.withColumn("starts", ~continues(F.lag, "before")).withColumn("ends", ~continues(F.lead, "after"))
    # What is left of a version are its first fetch and its last one, which may be the same.
    edges = marked.where("starts or ends")
    until = F.when(F.col("ends"), F.col("after")).otherwise(F.lead("after").over(year))
    found = edges.withColumn("valid_to", until).where("starts")
    return found.select(
        "country", "year", F.col("fetched_at").alias("valid_from"), "valid_to", F.inline("figures")
    )


def population_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return versions(read_source(spark, source_dir, "scraped_pages"))
