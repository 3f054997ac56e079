"""Readers and writers: Parquet source tables, CSV feeds, JDBC and the catalog."""

from panelstar.sources.tables import read_source
from panelstar.sources.csv import read_feed_csv, write_csv_with_bom
from panelstar.sources.jdbc import append_jdbc, read_jdbc

__all__ = ["append_jdbc", "read_feed_csv", "read_jdbc", "read_source", "write_csv_with_bom"]
