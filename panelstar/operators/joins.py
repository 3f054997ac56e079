"""Left joins whose hot right-side keys can be split over many tasks.

Adaptive execution splits a skewed partition of a sort-merge join only on
a side whose rows may be duplicated: for a left outer join that is the left
side alone, so a right-side key holding a large share of the rows lands in
one task.  An inner join may be split on either side.  When every left key
has at least one right row, the left join and the inner join give the same
rows, so the right side is completed with one all-NULL row for each left
key it lacks and joined with an inner join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstar.session import cut_lineage


def with_missing_keys(right: DataFrame, left_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``right`` plus one row with NULL non-key columns for each key of ``left_keys`` it lacks.

    Both key sets are distinct aggregates, combined on the map side, so a
    hot key costs one row per task before the anti join.
    """
    keys = list(keys)
    present = right.select(*keys).distinct()
    missing = left_keys.select(*keys).distinct().join(present, keys, "left_anti")
    nulls = [F.lit(None).cast(dtype).alias(name) for name, dtype in right.dtypes if name not in keys]
    return right.unionByName(missing.select(*keys, *nulls))


def left_join_splittable(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_keys: DataFrame | None = None
) -> DataFrame:
    """``left.join(right, keys, "left")`` as an inner join adaptive execution can split.

    The key columns of ``left`` must never be NULL.  ``left_keys`` may give
    the left key set when it is cheaper to read than ``left`` itself (after
    a chain of left joins it is still the first table's key set).
    """
    keys = list(keys)
    key_source = left if left_keys is None else left_keys
    return left.join(with_missing_keys(right, key_source, keys), keys, "inner")


def left_join_chain_splittable(left: DataFrame, rights: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """``left`` left-joined with each of ``rights`` in turn, every join splittable.

    Equal to chaining ``left_join_splittable``, but which right tables hold
    each left key is found once for all of them: the right key sets are
    unioned with one bit per table, OR-ed per key in one aggregate (combined
    on the map side), and joined to the left key set.  Each right table's
    filler rows are then a filter of that one key table, which is
    materialised (see ``cut_lineage``) because all joins read it.
    """
    keys = list(keys)
    if len(rights) > 62:
        raise ValueError("at most 62 right tables fit in one key mask")
    tagged = None
    for i, right in enumerate(rights):
        part = right.select(*keys, F.lit(1 << i).cast("bigint").alias("_table_bit"))
        tagged = part if tagged is None else tagged.unionByName(part)
    masks = tagged.groupBy(*keys).agg(F.bit_or("_table_bit").alias("_tables"))
    key_tables = cut_lineage(
        left.select(*keys).distinct().join(masks, keys, "left").select(
            *keys, F.coalesce(F.col("_tables"), F.lit(0).cast("bigint")).alias("_tables")
        )
    )
    out = left
    for i, right in enumerate(rights):
        missing = key_tables.filter((F.col("_tables").bitwiseAND(F.lit(1 << i))) == 0)
        nulls = [F.lit(None).cast(dtype).alias(name) for name, dtype in right.dtypes if name not in keys]
        out = out.join(right.unionByName(missing.select(*keys, *nulls)), keys, "inner")
    return out
