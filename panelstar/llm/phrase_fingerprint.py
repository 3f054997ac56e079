"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases of a growing dictionary, as a compressor would: each phrase is
the longest known one and one more word. Texts that would compress well together share many
phrases. The fingerprint keeps the least hashes of the phrase set, and two fingerprints estimate
how much of their phrase sets is common.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes kept; texts with fewer phrases are compared exactly.
KEPT = 128
#: Stands for the id of rows without one.
NO_ID = -(2**63)
COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def phrases(words: list[bytes]) -> set[int]:
    """Checksums of the dictionary phrases of a text; each follows from that of the phrase it extends."""
    known: set[int] = set()
    add, checksum, phrase = known.add, zlib.crc32, 0
    for word in words:
        phrase = checksum(word, phrase)
        if phrase not in known:
            add(phrase)
            phrase = 0
    return known


def fingerprint(text: str) -> str:
    """The least hashes of a text's phrases as base64; empty for a text without words."""
    found = phrases(text.encode("utf-8", "surrogatepass").split())
    # A checksum's bits are linear in the text's; the multiplication mixes them.
    hashes = np.fromiter(found, np.uint64, len(found)) * np.uint64(0xD6E8FEB86659FD93)
    least = np.unique((hashes >> np.uint64(32)).astype("<u4"))[:KEPT]
    return base64.b64encode(least).decode()


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases of two fingerprints, from 0 to 1; 1 for equal ones."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (one, other))
    least = np.union1d(a, b)[:KEPT] if max(len(a), len(b)) >= KEPT else np.union1d(a, b)
    common = np.intersect1d(np.intersect1d(a, b, assume_unique=True), least, assume_unique=True)
    return len(common) / len(least)


def compared_in_order(docs: DataFrame, altered: Callable[[str, str], str]) -> DataFrame:
    """``COMPARED``: each text's fingerprint, next to those of an altered version and of the next text.

    ``altered`` makes the altered version from a text and the next one. Texts follow each other by
    descending ``doc_id``, rows without one last; after the last comes the first. Rows of equal ids
    follow by text. A null text counts as empty, and an empty table gives no rows.

    The rows are dealt into ranges of ids, each of which also gets a copy of the row that follows its
    last one, so a task needs no more than its own range, and reads each text once.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("order")
    rows = docs.select(order, F.coalesce("text", F.lit("")).alias("text"))
    # Ids that are equal as doubles get the same range, so the ranges follow each other in any case.
    near = rows.withColumn("near", F.col("order").cast("double"))
    cuts = near.agg(F.percentile_approx("near", [i / parts for i in range(1, parts)])).first()[0]
    splits = [-float("inf"), *sorted({*(cuts or []), 0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="near", outputCol="range").transform(near).drop("near")
    tops = ranged.groupBy("range").agg(F.max("order").alias("order")).orderBy("range").collect()
    # The row after a range's last one is the first of the range below, or of the highest.
    follows = [(below.order, at.range) for at, below in zip(tops, [tops[-1], *tops], strict=False)] if tops else []
    copies = rows.join(F.broadcast(spark.createDataFrame(follows, "order bigint, range double")), "order")
    both = ranged.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, mark = None, ""
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                follows = waiting is not None and waiting.range == row.range
                if row.copy and not follows:
                    continue
                last, mark = mark, fingerprint(row.text)
                if follows:
                    found.append(compared(waiting.order, waiting.text, last, altered(waiting.text, row.text), mark))
                waiting = None if row.copy else row
            # As objects, since a missing id would turn the others into floats.
            yield pd.DataFrame(found, columns=names, dtype=object)

    def compared(order: int, text: str, own: str, other: str, following: str) -> tuple:
        digest = hashlib.sha256(other.encode("utf-8", "surrogatepass")).hexdigest()
        edited, doc_id = fingerprint(other), None if order == NO_ID else order
        return doc_id, len(text), digest, own, edited, likeness(own, edited), likeness(own, following)

    names = [x.split()[0] for x in COMPARED.split(", ")]
    dealt = both.repartition("range").sortWithinPartitions("range", "copy", F.desc("order"), "text")
    return dealt.mapInPandas(compare, COMPARED)
