"""A stored star that is brought up to date as crawled pages arrive.

Each delivery of pages first updates the stored history (see ``history_stream``), which tells the
areas whose figures may have changed. Only their facts are built again. Years and areas keep the ids
that earlier deliveries gave them, and new ones get the next ids, so reports that refer to ids stay
right. All feeds and lookups must be there from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.functions.text import norm_name
from panelstar.plans.refresh import plain_columns, with_declared_types
from panelstar.plans.star import (
    CleanFeeds,
    Star,
    build_dim_location,
    build_dim_religion,
    build_dim_time,
    build_fact,
    conform_history,
    merge_conformed,
)
from panelstar.session import cut_lineage
from panelstar.sources.keyed import KeyedTable
from panelstar.streaming.history_stream import HistoryStreamState, merge_batch


class GrowingStar:
    """The star and the crawl state that it was made from, stored under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: CleanFeeds,
        religion_classes: DataFrame,
        area_continents: DataFrame,
        buckets: int = 16,
    ) -> None:
        def table(name: str, key: str) -> KeyedTable:
            return KeyedTable(spark, f"{root.rstrip('/')}/{name}", plain_columns(name), key, buckets)

        self.crawl = HistoryStreamState(spark, f"{root.rstrip('/')}/crawl", buckets)
        self.dim_time = table("dim_time", "year")
        self.dim_location = table("dim_location", "entity")
        self.fact = table("fact", "location_id")
        self.feeds, self.area_continents = feeds, area_continents
        self.dim_religion = with_declared_types(build_dim_religion(religion_classes), "dim_religion")

    def read(self) -> Star:
        """The star after all deliveries so far."""
        return Star(self.dim_time.read(), self.dim_location.read(), self.dim_religion, self.fact.read())

    def deliver(self, pages: DataFrame) -> None:
        """Bring the star up to date with more crawled pages.

        Pages that were delivered before change nothing. A delivery that was stopped can be repeated.
        """
        merge_batch(pages, self.crawl, self._rebuild)

    def _rebuild(self, areas: DataFrame) -> None:
        """Replace the facts of some areas (``country``) by those of the current history."""
        entities = cut_lineage(areas.select(norm_name(F.col("country")).alias("entity")).distinct())
        history = conform_history(self.crawl.read_history()).join(entities, "entity", "left_semi")
        history = cut_lineage(history)
        self._add_members(self.dim_time, "time_id", history, build_dim_time)
        self._add_members(
            self.dim_location, "location_id", history, lambda x: build_dim_location(x, self.area_continents)
        )
        places = self.dim_location.read()
        panel = merge_conformed(history, self.feeds)
        fact = build_fact(panel, self.dim_time.read(), places, self.dim_religion)
        self.fact.replace(with_declared_types(fact, "fact"), places.join(entities, "entity", "left_semi"))

    @staticmethod
    def _add_members(dimension: KeyedTable, id_column: str, history: DataFrame, build) -> None:
        """Give the members of `history` that a dimension lacks the ids after its highest one."""
        stored = dimension.read()
        new = history.join(stored.select(dimension.key), dimension.key, "left_anti")
        highest = stored.agg(F.max(id_column)).first()[0] or 0
        members = cut_lineage(build(new).withColumn(id_column, F.col(id_column) + highest))
        dimension.replace(members, members)
