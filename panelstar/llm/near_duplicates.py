"""Near-duplicate documents by ProbMinHash signatures, banding and an exact check.

A text is the set of its distinct five-word shingles. Each shingle is a Poisson process, all of the
same rate; its arrivals fall on random registers, and every register keeps the shingle that arrives
first. Two texts agree in a register with a probability equal to the Jaccard similarity of their
sets, the measure that the exact check uses too. Texts that agree in all registers of a band share a
bucket. They are first compared with a few hubs of the bucket. Where that leaves a bucket in several
classes, a set-similarity join finds the links between these: texts that are similar enough share one
of their rarest shingles. Each text is compared with the most central one that it shares such a shingle
with, and then with what is left in other classes, so even a large group of texts that are nearly
similar takes few comparisons. Linked texts form classes.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Every text is first compared with so many others of a large class, if it has as many.
HUBS = 3
#: 25 bands of 5 registers miss a pair of similarity 0.8 once in 20,000 times.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Size of the bitmap in `likely_among`: 4 MB, however many rows it stands for.
ROW_BITS = 1 << 25
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it has fewer words."""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words)) or 1
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = _mix(total + hashes[i : i + len(total)] + _ODD)
    return total


def signature(elements: np.ndarray) -> np.ndarray:
    """Of distinct shingles, the one that arrives first in each register; zeros without any."""
    first, winner = np.full(REGISTERS, np.inf), np.zeros(REGISTERS, np.uint64)
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        random = _mix(elements + np.uint64(step * int(_ODD) % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 1) / 2**53)
        register = (random & np.uint64(0x7FF)).astype(np.int64) * REGISTERS >> 11
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = elements[won]
        # An element that is later than every register's first can change nothing any more.
        going = time < first.max()
        elements, time = elements[going], time[going]
    return winner


def similarity(one: str, other: str) -> float:
    """Exact Jaccard similarity of the distinct shingles of two texts."""
    a, b = _distinct(one), _distinct(other)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / ((len(a) + len(b) - common) or 1)


@functools.lru_cache(maxsize=64)
def _distinct(text: str) -> np.ndarray:
    return np.unique(shingles(text))


def text_key(text: Column) -> Column:
    """Equal for equal texts; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def band_hashes(texts: DataFrame) -> DataFrame:
    """The sketch of each row of (``key``, ``text``).

    ``n`` counts its distinct shingles, and ``bands`` names the bucket of each band.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = (np.arange(REGISTERS, dtype=np.uint64) * _ODD).reshape(BANDS, -1)
        for batch in batches:
            counts, bands = [], []
            # One text after the other, so that the shingles of a whole batch are never in memory.
            for text in batch.text:
                found = np.unique(shingles(text))
                mixed = _mix(_mix(signature(found).reshape(BANDS, -1)) + place)
                counts.append(len(found))
                bands.append(mixed.sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pd.DataFrame({"key": batch.key, "n": counts, "bands": bands})

    return texts.mapInPandas(sketch, "key binary, n bigint, bands array<bigint>")


def shared_buckets(bands: DataFrame) -> DataFrame:
    """A row per text and bucket with more than one text: ``bucket``, ``key``, ``n``, ``hub``, ``hub_n``.

    One text of a bucket is its hub. Buckets choose it by one of a few orders, so the buckets that
    a large class fills agree on few hubs.
    """
    rows = bands.select(F.explode("bands").alias("bucket"), "key", "n")
    order = F.struct(F.xxhash64("key", F.pmod("bucket", F.lit(HUBS))).alias("order"), "key", "n")
    hubs = rows.groupBy("bucket").agg(F.min(order).alias("hub"), F.count("*").alias("size"))
    hubs = hubs.where("size > 1").select("bucket", F.col("hub.key").alias("hub"), F.col("hub.n").alias("hub_n"))
    return rows.join(hubs, "bucket")


def alike_in_size(one: str, other: str) -> Column:
    """Whether two sets of so many shingles can be similar at all."""
    return F.least(one, other) >= F.greatest(one, other) * SIMILAR


def likely_among(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` and ``key`` are those of a ``chosen`` row, and few others.

    No text is shuffled for it: all tasks get a bitmap of the hashed ids and keys.
    """
    place = F.pmod(F.xxhash64("doc_id", "key"), F.lit(ROW_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = chosen.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1)))
    held = F.getbit(F.conv(byte, 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return rows.withColumn("part", part).join(F.broadcast(bitmap), "part").where(held).select(rows.columns)


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) to compare first: each text with the hubs of its `shared_buckets`."""
    return _ordered(shared.where("hub != key").where(alike_in_size("n", "hub_n")))


def between_classes(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``key`` of the texts whose buckets hold several classes, by ``labels``."""
    rows = cut_lineage(with_labels(shared.select("bucket", "key"), labels))
    mixed = rows.groupBy("bucket").agg(F.min("label").alias("one"), F.max("label").alias("other"))
    return rows.join(mixed.where("one != other"), "bucket").select("key").distinct()


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``key``, ``n``, ``shingle`` and its ``rank`` for the shingles that a similar text must share one of.

    A text's shingles are ranked from 0 by how many of the texts hold them, rarest first. A text that
    shares only later ones has too few in common. Shingles of one text alone are counted, but left out.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingles(x)).view(np.int64) for x in batch.text]
            yield pd.DataFrame({"key": batch.key, "shingles": sets})

    sets = texts.select("key", "text").mapInPandas(hashed, "key binary, shingles array<bigint>")
    # Short numbers stand for the keys while the shingles are shuffled.
    sets = cut_lineage(sets.withColumn("number", F.monotonically_increasing_id()))
    rows = sets.select("number", F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    common = F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"]
    ranked = rows.join(held, "shingle").groupBy("number").agg(common.alias("common"))
    ranked = ranked.join(sets.select("number", "key", F.size("shingles").alias("n")), "number")
    own = F.col("n") - F.size("common")
    telling = F.col("n") - F.ceil(F.col("n") * SIMILAR - 1e-9).cast("int") + 1 - own
    ranked = ranked.withColumn("own", own).where(telling > 0)
    ranked = ranked.select("key", "n", "own", F.posexplode(F.slice("common", F.lit(1), telling)).alias("at", "shingle"))
    return ranked.select("key", "n", "shingle", (F.col("own") + F.col("at")).alias("rank"))


def central_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each text with the most central one that has a rare shingle in common with it.

    ``rows`` are `rare_shingles` with the texts' ``label``. The most central text has the fewest
    rarer shingles, as an original has among its edited copies.
    """
    hub = F.min(F.struct("rank", "key", "n", "label"))
    hubs = rows.groupBy("shingle").agg(hub.alias("hub"))
    hubs = hubs.select("shingle", *[F.col(f"hub.{x}").alias(f"hub_{x}") for x in ("rank", "key", "n", "label")])
    return _able(rows.join(hubs, "shingle"))


def pairs_between(rows: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of texts of different labels that may be similar; none of these is missing.

    ``rows`` are `rare_shingles` with the texts' ``label``. The texts outside a shingle's largest
    class meet its texts of other classes, so the members of one class never meet each other.
    """
    classes = rows.groupBy("shingle", "label").count()
    largest = classes.groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("classes")
    )
    mixed = rows.join(largest.where("classes > 1"), "shingle")
    outside = mixed.where("label != largest")
    outside = outside.select("shingle", *[F.col(x).alias(f"hub_{x}") for x in ("rank", "key", "n", "label")])
    return _able(mixed.join(outside, "shingle"))


def _able(both: DataFrame) -> DataFrame:
    """The pairs of different labels that can still have enough in common from their shingle on."""
    left = F.least(F.col("n") - F.col("rank"), F.col("hub_n") - F.col("hub_rank"))
    enough = left >= (F.col("n") + F.col("hub_n")) * (SIMILAR / (1 + SIMILAR)) - 1e-9
    able = both.where("label != hub_label").where(alike_in_size("n", "hub_n") & enough)
    return _ordered(able.withColumnRenamed("hub_key", "hub"))


def with_labels(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows with the ``label`` of their key's class; a key without links is its own."""
    return keys.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("hub", "key").alias("a"), F.greatest("hub", "key").alias("b")).distinct()


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough, by their exact similarity.

    ``texts`` has a row (``key``, ``text``) for each of them.
    """

    @F.pandas_udf("double")
    def compare(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(map(similarity, one, other), dtype=float)

    sides = [texts.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    both = pairs.join(sides[1], "b").join(sides[0], "a")
    return both.where(compare("text_a", "text_b") >= SIMILAR).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(``key``, ``label``) of every linked key: the least key it is connected to.

    Large-star and small-star steps take turns: each key's neighbours are linked to the least of
    them until nothing changes. Only least neighbours are aggregated, so a key with very many
    links is no burden to one task.
    """
    edges, before = cut_lineage(links.select("a", "b")), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        edges = large.where("a < b").distinct()
        down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(lowest, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        edges = small.where("a < b").union(lowest.select("m", "u")).distinct()
        edges = cut_lineage(edges.toDF("a", "b"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("key"), F.col("a").alias("label"))
        before = state


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``key``, ``class_key``) of every row of `docs`; equal class keys, one class.

    Exact copies are one text from the start. Texts of no words are copies of each other only if
    they are equal.
    """
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    members = keyed.select("doc_id", "key")
    texts = keyed.where("text != ''")
    # Equal texts have equal sketches.
    bands = band_hashes(texts.select("key", "text")).groupBy("key")
    bands = cut_lineage(bands.agg(F.first("n").alias("n"), F.first("bands").alias("bands")))
    shared = cut_lineage(shared_buckets(bands))
    # Only texts that share a bucket are read again, and each from one document, however many copies it has.
    found = texts.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    found = cut_lineage(found.join(shared.select("key"), "key", "left_semi"))
    texts = cut_lineage(likely_among(texts, found).groupBy("key").agg(F.first("text").alias("text")))
    links = cut_lineage(linked(hub_pairs(shared), texts))
    labels = components(links)
    rest = cut_lineage(between_classes(shared, labels))
    if not rest.isEmpty():
        rare = cut_lineage(rare_shingles(texts.join(rest, "key")))
        # Once texts are linked to the central ones, few are left to compare with each other.
        for pairs in (central_pairs, pairs_between):
            more = cut_lineage(linked(pairs(with_labels(rare, labels)), texts))
            if not more.isEmpty():
                links = links.union(more)
                labels = components(links)
    label = F.coalesce("label", "key").alias("class_key")
    return members.join(labels, "key", "left").select("doc_id", "key", label)


def classes_by_id(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``class_id``): the least doc_id of each document's class."""
    found = cut_lineage(duplicate_classes(docs))
    least = found.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return found.join(least, "class_key").select("doc_id", "class_id")


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes_by_id(spark.read.parquet(f"{source_dir}/documents.parquet"))
