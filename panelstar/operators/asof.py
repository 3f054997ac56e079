"""As-of lookups: the latest value known at a point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, key: str, at: str, measures: Sequence[str]) -> DataFrame:
    """``rows`` with each measure's latest value up to the row, and ``<measure>_at``, when it was given.

    Later values are never used, and a value may be of any age. Rows must be unique in
    (``key``, ``at``). One window per key carries the values forward, so no range join is needed.
    """
    past = Window.partitionBy(key).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {m: F.last(F.when(F.col(m).isNotNull(), F.struct(m, at)), ignorenulls=True).over(past) for m in measures}
    others = [c for c in rows.columns if c not in known]
    found = rows.select(*others, *[x.alias(m) for m, x in known.items()])
    values = [(F.col(f"{m}.{m}").alias(m), F.col(f"{m}.{at}").alias(f"{m}_at")) for m in measures]
    return found.select(*others, *[x for pair in values for x in pair])
