"""Classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conflict labels of the warehouse, from least to most deaths.
CONFLICT_LOW, CONFLICT_MEDIUM, CONFLICT_HIGH = "Baixo", "Médio", "Alto"
CONFLICT_ORDER = (CONFLICT_LOW, CONFLICT_MEDIUM, CONFLICT_HIGH)


def conflict_level(
    total: Column,
    low_below: float = 100,
    medium_below: float = 1000,
    labels: tuple[str, str, str] = CONFLICT_ORDER,
) -> Column:
    """Classify a death total: below 100 low, below 1000 medium, else high.

    A NULL total fails both comparisons and is classed high, as the source
    pipeline does.
    """
    low, medium, high = labels
    return F.when(total < low_below, low).when(total < medium_below, medium).otherwise(high)


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten (floor, also for negatives)."""
    return (year - F.pmod(year, F.lit(10))).cast("int")
