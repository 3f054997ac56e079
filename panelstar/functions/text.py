"""Text-to-value column expressions.

All functions take and return ``Column`` objects, so they stay inside
Spark's generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent.  NaN, inf, "1,5" and "<12" are
# not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number, as used for years and population counts.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# White space in the Unicode sense (tab, line breaks, no-break space ...):
# every character Python's ``str.isspace`` accepts.  ``F.trim`` alone only
# removes the ASCII space.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
_RUN_WS = r"(?U)\s+"

# Tokens that mean "no value" in a percent cell (compared case-insensitively).
PERCENT_MISSING = ("N.A.", "NA", "NAN", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_ws(c: Column | str) -> Column:
    """Replace runs of Unicode white space by one space and trim."""
    return trim_ws(F.regexp_replace(_col(c), _RUN_WS, " "))


def _trimmed_as(c: Column | str, pattern: str, dtype: str) -> Column:
    """The trimmed text as ``dtype`` where it matches ``pattern``, else NULL; trimmed only once."""
    parsed = F.transform(F.array(trim_ws(c)), lambda t: F.when(t.rlike(pattern), t.try_cast(dtype)))
    return parsed[0]


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL input gives False."""
    return F.coalesce(trim_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The text as a double when it is a number by ``is_number``, else NULL."""
    return _trimmed_as(c, NUMBER_PATTERN, "double")


def to_whole(c: Column | str, dtype: str = "bigint") -> Column:
    """The trimmed text as an integer when it is all digits (with sign), else NULL."""
    return _trimmed_as(c, WHOLE_PATTERN, dtype)


def parse_grouped_whole(c: Column | str, dtype: str = "bigint") -> Column:
    """A whole number written with thousands commas (``1,234``); else NULL.

    Only commas are removed, so ``1 234`` is not a number.
    """
    return to_whole(F.translate(_col(c), ",", ""), dtype)


def parse_percent(c: Column | str) -> Column:
    """A percent cell such as ``0.89 %`` as the number 0.89 (not divided by 100).

    The text is trimmed, the percent sign dropped and trimmed again; the
    missing-value tokens and anything that is not a number give NULL.
    """
    t = trim_ws(F.translate(trim_ws(c), "%", ""))
    missing = F.upper(t).isin(*PERCENT_MISSING)
    return F.when(~missing, to_number(t))


def norm_name(c: Column | str, null_as_empty: bool = True) -> Column:
    """Conform an area name: trim white space and lower-case; accents stay.

    With ``null_as_empty`` a NULL name becomes the empty string, so that it
    still forms a join key.
    """
    n = F.lower(trim_ws(c))
    return F.coalesce(n, F.lit("")) if null_as_empty else n
