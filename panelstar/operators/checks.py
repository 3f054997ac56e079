"""Key and column checks run before a warehouse load.

Parquet tables do not enforce primary keys, foreign keys or NOT NULL, so the
constraints a relational warehouse would enforce are reported here as
violation tables.  Every check aggregates first and joins only the reduced
result, so its cost is one pass over the fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, table_name: str, key_cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row: ``table_name, key_text, rows``.

    ``key_text`` joins the key values with ``|``; NULL shows as empty text.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.concat_ws("|", *parts).alias("key_text"),
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def orphan_keys(fact: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each foreign key: rows whose value matches no dimension row, and NULL rows.

    ``references`` maps a fact column to ``(dimension, id column)``.  The fact
    is first reduced to its distinct key values with their row counts, so the
    join touches one row per key value, not per fact row.
    """
    out = None
    for column, (dim, id_col) in references.items():
        per_key = fact.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        ids = dim.select(F.col(id_col).alias(column)).distinct().withColumn("_hit", F.lit(True))
        joined = per_key.join(ids, column, "left")
        row = joined.agg(
            F.coalesce(
                F.sum(F.when(F.col(column).isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                F.lit(0),
            ).cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias("null_rows"),
        ).select(F.lit(column).alias("column_name"), "orphan_rows", "null_rows")
        out = row if out is None else out.unionByName(row)
    return out


def column_violations(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """NULLs in NOT NULL columns and values longer than their declared length.

    One row per column named in a rule, in one aggregate over the table.
    Length is counted in characters.
    """
    max_length = dict(max_length or {})
    columns = list(dict.fromkeys([*not_null, *max_length]))
    aggs = []
    for c in columns:
        nulls = F.count_if(F.col(c).isNull()) if c in not_null else F.lit(0)
        long = F.count_if(F.length(F.col(c)) > max_length[c]) if c in max_length else F.lit(0)
        aggs.append(F.struct(F.lit(c).alias("column_name"), nulls.cast("bigint").alias("null_rows"),
                             long.cast("bigint").alias("too_long_rows")))
    row = df.agg(F.array(*aggs).alias("_v"))
    return row.select(F.inline("_v")).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_rows", "too_long_rows"
    )
