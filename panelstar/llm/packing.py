"""Packing of tokenised documents into training sequences by exact complements, then best fit.

Each document becomes its token ids and an end id. Documents longer than a sequence are cut
into whole sequences and one shorter first piece. Where pieces go is planned on the counts of
their lengths alone, a table as short as a sequence is long; the pieces then find their places
by their rank among those of equal length, so no piece passes through the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.llm.tokens import encode_all, vocabulary_path
from panelstar.session import cut_lineage

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Pieces of one length are ranked in so many groups, so that a very common length is spread.
RANK_GROUPS = 256


def cut_to_pieces(
    docs: DataFrame, size: int, end_id: int, vocabulary: str, with_ids: bool = False
) -> DataFrame:
    """One row per piece of each document: its place in the document's ids, length and checksum.

    A null or empty text still gives the end id. ``with_ids`` adds the piece's ids as
    little-endian unsigned 32-bit numbers. Repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.doc_id, encode_all(batch.text, vocabulary), strict=True):
                ids += end
                count = len(ids) // 4
                cuts = [0, *range(count % size or size, count + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
            found = pd.DataFrame(
                rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            ).astype({"doc_id": "Int64"})
            yield found if with_ids else found.drop(columns="ids")

    schema = PIECES + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, schema)


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to `gap`, longest first; None without any.

    ``left[n]`` is the number of pieces of length n that have no place yet.
    """
    if left[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        low = np.arange(max(1, total - most), total // 2 + 1)
        high = total - low
        fits = np.flatnonzero((left[low] > 0) & (left[high] > (low == high)))
        return [int(high[fits[0]]), int(low[fits[0]])] if len(fits) else None

    if found := pair(gap, gap - 1):
        return found
    for longest in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * longest < gap:
            break
        left[longest] -= 1
        rest = pair(gap - longest, longest)
        left[longest] += 1
        if rest:
            return [longest, *rest]
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which lengths: (times, lengths), for all pieces counted.

    The longest piece left opens a sequence. Lengths that fill its gap exactly are taken, as
    often as all of them are available; where none do, the longest piece that fits goes in
    (best fit) and the smaller gap is tried again.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for opening in range(size, 0, -1):
        while left[opening]:
            left[opening] -= 1
            lengths, gap = [opening], size - opening
            while gap:
                exact = exact_fill(left, gap)
                shorter = np.flatnonzero(left[: gap + 1])
                if not exact and not len(shorter):
                    break
                for length in exact or [int(shorter[-1])]:
                    left[length] -= 1
                    lengths.append(length)
                    gap -= length
            more = min(int(left[n]) // k for n, k in Counter(lengths).items())
            for length in lengths:
                left[length] -= more
            plan.append((1 + more, lengths))
    return plan


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """`pieces` with the sequence that each goes to and its offset there.

    ``pieces`` must be stored, since it is read more than once; all its columns are kept. An
    empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # Runs of ranks of one length that lie at the same offset of consecutive sequences.
    used, sequence, runs = Counter(), 0, []
    for times, lengths in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset, times))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs) or [(0, 0, 0, 0, 0)], np.int64)
    keys = table[:, 0] * 2**48 + table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def places(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1
        return pd.DataFrame(
            {"sequence_id": table[run, 2] + rank - table[run, 1], "offset": table[run, 3]}
        )

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("_rank", F.row_number().over(order) - 1)
    placed = ranked.join(ranks.drop("count"), ["length", "_group"]).withColumn(
        "_place", places("length", F.col("_rank") + F.col("_before"))
    )
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    size: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Every piece of ``docs`` (``doc_id``, ``text``) with its sequence and offset.

    Other columns of ``docs`` are not carried along; join them by ``doc_id``.
    """
    path = vocabulary or vocabulary_path()
    return place_pieces(cut_lineage(cut_to_pieces(docs, size, end_id, path, with_ids)), size)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
