"""Spark operators and jobs for an entity-by-year indicator warehouse.

The package reads crawled population pages and landed indicator feeds,
cleans and conforms them, merges them into a star schema (one fact, three
dimensions), validates and stores it, and answers report and profiling
questions over it.  Every job is a lazy Spark plan: DataFrame in,
DataFrame out.

Sub-packages:

``functions``  column expressions (number parsing, name cleaning, levels)
``sources``    readers and writers (Parquet tables, CSV, JDBC, catalog)
``operators``  generic distributed operators (quantiles, ordered ids,
               HTML table extraction, profiling, key checks)
``plans``      the warehouse jobs built from those operators
``streaming``  the incremental population-history job
"""

__version__ = "0.1.0"
