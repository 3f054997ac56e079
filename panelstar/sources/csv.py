"""CSV feeds: landed input files and analyst exports.

Feeds are UTF-8 with a header row and an optional byte-order mark; fields
holding a comma, quote or line break are quoted with doubled inner quotes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values read as missing, in addition to the empty field.
MISSING_TOKENS = ("NA", "N/A", "NULL", "NaN", "nan", "null", "None", "n/a", "#N/A", "<NA>")

_BOM = "\ufeff"


def read_feed_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a landed CSV feed by header name and cast to declared types.

    ``columns`` maps each wanted header name to its Spark SQL type.  Columns
    are picked by name, so their order in the file does not matter.  An empty
    field or one of ``missing_tokens`` becomes NULL; white space inside fields
    is kept.

    A file with a line break inside a quoted field is read by one task; all
    others are split over tasks.  A pass over the lines finds out which files
    have one.  ``multiline`` (true or false for all files) saves that pass.
    """
    if multiline is None:
        files = {True: files_with_quoted_breaks(spark, path)}
        every = {unquote(x) for x in spark.read.text(path).inputFiles()}
        files[False] = sorted(every - set(files[True]))
        parts = [_typed(_read_raw(spark, x, m), columns, missing_tokens) for m, x in files.items() if x]
        if parts:
            return reduce(DataFrame.union, parts)
    return _typed(_read_raw(spark, path, bool(multiline)), columns, missing_tokens)


def files_with_quoted_breaks(spark: SparkSession, path: str) -> list[str]:
    """The files under ``path`` in which a quoted field goes on in the next line.

    Quotes come in pairs, inner ones doubled, so the line where such a field begins has an odd number.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).withColumn("file", F.input_file_name())
    found = lines.filter(quotes % 2 == 1).select("file").distinct().collect()
    return sorted(unquote(r.file) for r in found)


def _read_raw(spark: SparkSession, path: str | list[str], multiline: bool) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Spark removes a leading byte-order mark; strip it from the first name
    # anyway so that files written by other tools read the same.
    return raw.toDF(*[c.lstrip(_BOM) for c in raw.columns])


def _typed(raw: DataFrame, columns: Mapping[str, str], missing_tokens: tuple[str, ...]) -> DataFrame:
    out = []
    for name, dtype in columns.items():
        c = F.col(f"`{name}`")
        if missing_tokens:
            c = F.when(~c.isin(*missing_tokens), c)
        if dtype != "string":
            c = c.cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)


def write_csv_with_bom(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header row that starts with a byte-order mark.

    Every part file begins with the mark and the header, so each part reads
    on its own.  Existing output at ``path`` is replaced.  NULL is written as
    an empty field.  ``single_file`` gathers the rows into one part, which is
    only sensible for small tables.
    """
    first, *rest = df.columns
    out = df.toDF(_BOM + first, *rest)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
