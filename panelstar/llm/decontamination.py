"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Documents are cut into overlapping passages, weighted by TF-IDF over all passages. A randomised
singular value decomposition, summed up over all tasks, gives the directions in which the passages
differ most. All passages and items are then compared there by cosine, so reworded items come near
too.
Items that consist of very common words, as those do that leaked into a large share of all
passages, have no such direction; they are searched for by how many of their words a passage holds.
A longest common subsequence and the item's last words then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.llm.license_scan import words_of
from panelstar.llm.near_duplicates import text_key

#: Words of a passage; the next one starts after half of them.
PASSAGE = 32
#: Latent dimensions, and the cosine from which a passage is a candidate.
DIMENSIONS, NEAR = 128, 0.5
#: Weight that a passage must have in words of the benchmark, as a share of its whole weight.
KNOWN = 0.4
#: Words in a larger share of all passages get no direction. An item that may be matched by such
#: words alone is searched for by its words instead.
COMMON_SHARE = 0.05
OTHER, COMMON = -1, -2
#: Words, about, that a task adds to the latent directions, or searches, at once.
WORDS_AT_ONCE = 20_000
#: Items that are searched for at once; more are searched for in blocks.
ITEMS_AT_ONCE = 5_000
#: An item leaked if so much of it stands in a document in order; less will do with its answer.
WHOLE, REWORDED, ANSWER = 0.8, 0.6, 0.5
#: The last words of an item hold its answer.
ANSWER_WORDS = 5
#: A document is known by its id and the key of its text, as ids may be null or repeated.
FOUND = "doc_id bigint, text_key binary, item_id bigint, cosine double, common double, answer double"


class Item(NamedTuple):
    item_id: int
    words: list[bytes]


class Space(NamedTuple):
    """The benchmark's words with their weights, and the latent directions (words x dimensions)."""

    index: dict[bytes, int]
    weights: np.ndarray
    unknown: float
    axes: np.ndarray


def folded(text: str | None) -> list[bytes]:
    return words_of((text or "").lower())


def windows(size: int) -> np.ndarray:
    """Where the passages of a text of `size` words start."""
    return np.arange(0, max(1, size - PASSAGE // 2), PASSAGE // 2)


def passages(words: list[bytes], index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, word number) of the telling words in each passage, once each; other words' counts.

    ``index`` numbers the benchmark's words; ``COMMON`` marks those too common to tell. The last
    array counts the words of each passage that are not in the benchmark at all.
    """
    numbers = np.fromiter(map(index.get, words, repeat(OTHER)), np.int64, len(words))
    half = PASSAGE // 2
    starts = windows(len(words))
    at = np.flatnonzero(numbers >= 0)
    # A word lies in the passage that starts in its own half and in the one before.
    passage = np.concatenate([at // half, at // half - 1])
    number = np.concatenate([numbers[at], numbers[at]])
    inside = (passage >= 0) & (passage < len(starts))
    both = np.unique(passage[inside] * len(index) + number[inside])
    others = np.r_[0, np.cumsum(numbers == OTHER)]
    return both // len(index), both % len(index), others[np.minimum(starts + PASSAGE, len(words))] - others[starts]


def sums_of(rows: np.ndarray, number: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``rows[number]`` over each stretch of ``number``; ``starts`` are their first places.

    The first rows of all stretches are added at once, then the second ones, and so on, which is many
    times as fast as one stretch after the other.
    """
    sizes = np.diff(np.r_[starts, len(number)])
    order = np.argsort(-sizes, kind="stable")
    first, shorter = starts[order], -sizes[order]
    total = rows[number[first]]
    for k in range(1, sizes.max(initial=0)):
        longer = np.searchsorted(shorter, -k)
        total[:longer] += rows[number[first[:longer] + k]]
    result = np.empty_like(total)
    result[order] = total
    return result


def passage_counts(docs: DataFrame, index: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many passages of all documents each word occurs, and the number of passages."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(index) + 1, np.int64)
        for batch in batches:
            for text in batch.text:
                _, number, others = passages(folded(text), index)
                total[:-1] += np.bincount(number, minlength=len(index))
                total[-1] += len(others)
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    rows = docs.select("text").mapInPandas(count, "word bigint, n bigint")
    total = np.zeros(len(index) + 1, np.int64)
    for row in rows.groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row["word"]] = row["n"]
    return total[:-1], int(total[-1])


def latent_axes(docs: DataFrame, items: list[Item], index: dict[bytes, int], weights: np.ndarray) -> np.ndarray:
    """Orthonormal directions that hold most of the passages' TF-IDF matrix A.

    One step of the randomised method: A'A applied to random vectors. Each task adds up its own
    passages; the sums have one row per benchmark word. The items are passages as well.
    """
    size = min(DIMENSIONS, len(index))
    random = np.random.default_rng(7).standard_normal((len(index), size)).astype(np.float32)
    scaled = random * weights[:, None].astype(np.float32)

    def applied(number: np.ndarray, passage: np.ndarray, total: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        sums = sums_of(scaled, number, starts)
        order = np.argsort(number, kind="stable")
        ordered = number[order]
        rows = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        row_of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(passage)]))
        total[ordered[rows]] += sums_of(sums, row_of[order], rows)

    def apply_all(found: list[tuple[np.ndarray, np.ndarray]], total: np.ndarray) -> None:
        number, passage = map(np.concatenate, zip(*found, strict=True))
        start = 0
        while start < len(number):
            end = start + WORDS_AT_ONCE
            # No passage is cut.
            end = int(np.searchsorted(passage, passage[end])) if end < len(number) else len(number)
            applied(number[start:end], passage[start:end], total)
            start = end

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(index), size), np.float32)
        found, held, first = [], 0, 0
        for batch in batches:
            for text in batch.text:
                passage, number, others = passages(folded(text), index)
                found.append((number, passage + first))
                held, first = held + len(number), first + len(others)
                if held >= WORDS_AT_ONCE:
                    apply_all(found, total)
                    found, held = [], 0
        if held:
            apply_all(found, total)
        blocks = [total[i : i + 64].tobytes() for i in range(0, len(total), 64)]
        yield pd.DataFrame({"block": range(len(blocks)), "sums": blocks})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.frombuffer(x, np.float32).astype(float) for x in parts.sums)
        return pd.DataFrame({"block": parts.block[:1], "sums": [summed.tobytes()]})

    # A block's group has one row per task, whatever the number of documents.
    schema = "block int, sums binary"
    parts = docs.select("text").mapInPandas(multiply, schema).groupBy("block").applyInPandas(add, schema)
    rows = sorted((r["block"], bytes(r["sums"])) for r in parts.collect())
    product = np.frombuffer(b"".join(x for _, x in rows)).reshape(-1, size).copy() if rows else 0
    product = product + np.zeros((len(index), size))
    for item in items:
        passage, number, _ = passages(item.words, index)
        own = np.zeros((len(index), size), np.float32)
        if len(number):
            applied(number, passage, own)
        product += own
    return np.linalg.qr(product * weights[:, None])[0].astype(np.float32)


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine operation per word of `words`."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in words:
        both = state & places.get(word, 0)
        state = (state + both | state - both) & full
    return len(item) - state.bit_count()


def is_plain(item: Item, index: dict[bytes, int]) -> bool:
    """Whether an item can be matched by common words alone."""
    return sum(index[x] == COMMON for x in item.words) >= REWORDED * len(item.words)


def leaks(docs: DataFrame, items: list[Item], space: Space) -> DataFrame:
    """``FOUND`` of every item in a document."""
    known = []
    for item in items:
        passage, number, others = passages(item.words, space.index)
        for i in range(len(others)):
            vector = (space.axes[number[passage == i]] * space.weights[number[passage == i], None]).sum(axis=0)
            known.append(vector / (np.linalg.norm(vector) or 1))
    owner = np.repeat(np.arange(len(items)), [len(windows(len(x.words))) for x in items])
    vectors = np.array(known, np.float32).T
    scaled = space.axes * space.weights[:, None].astype(np.float32)
    plain = [i for i, x in enumerate(items) if is_plain(x, space.index)]
    plain_index = {x: i for i, x in enumerate(sorted({x for i in plain for x in items[i].words}))}
    held = np.zeros((len(plain_index), len(plain)), np.float32)
    for j, i in enumerate(plain):
        for word in items[i].words:
            held[plain_index[word], j] += 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, group, held = [], [], 0
            for doc_id, key, text in zip(batch.doc_id, batch.text_key, batch.text, strict=True):
                group.append((doc_id, key, folded(text)))
                held += len(group[-1][2])
                if held >= WORDS_AT_ONCE:
                    rows += matches(group)
                    group, held = [], 0
            if group:
                rows += matches(group)
            names = ["doc_id", "text_key", "item_id", "cosine", "common", "answer"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

    def matches(group: list[tuple[int, bytes, list[bytes]]]) -> Iterator[tuple]:
        for (doc_id, key, words), found in zip(group, candidates([x for *_, x in group]), strict=True):
            if plain:
                add_plain(words, found)
            present = set(words) if found else set()
            for item, (cosine, places) in sorted(found.items()):
                if may_hold(present, items[item].words) and (match := best_match(items[item].words, words, places)):
                    yield doc_id, key, items[item].item_id, cosine, *match

    def candidates(texts: list[list[bytes]]) -> list[dict[int, tuple[float, list[int]]]]:
        """For each text, by item: the best cosine and the words where its candidate passages start."""
        parts = [passages(words, space.index) for words in texts]
        sizes = [len(x) for *_, x in parts]
        first = np.r_[0, np.cumsum(sizes)]
        passage = np.concatenate([x + start for (x, _, _), start in zip(parts, first, strict=False)])
        number, others = (np.concatenate([x[i] for x in parts]) for i in (1, 2))
        text_of = np.repeat(np.arange(len(texts)), sizes)
        energy = np.bincount(passage, space.weights[number] ** 2, len(others))
        norm = np.sqrt(energy + others * 0.25 * space.unknown**2)
        # Other words are at right angles to every item, so they only lower a full cosine.
        able = np.flatnonzero((np.sqrt(energy) >= KNOWN * norm) & (energy > 0))
        found: list[dict[int, tuple[float, list[int]]]] = [{} for _ in texts]
        for start in range(0, len(able), 1000):
            some = able[start : start + 1000]
            chosen = np.zeros(len(others), bool)
            chosen[some] = True
            keep = chosen[passage]
            kept = passage[keep]
            starts = np.flatnonzero(np.r_[True, kept[1:] != kept[:-1]])
            latent = sums_of(scaled, number[keep], starts)
            latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
            cosines = latent @ vectors
            near, item = np.nonzero(cosines >= NEAR)
            text = text_of[some[near]]
            places = (some[near] - first[text]) * (PASSAGE // 2)
            hits = (x.tolist() for x in (text, owner[item], cosines[near, item], places))
            for i, j, cosine, place in zip(*hits, strict=True):
                best, before = found[i].get(j, (0.0, []))
                before.append(place)
                found[i][j] = max(best, cosine), before
        return found

    def add_plain(words: list[bytes], found: dict[int, tuple[float, list[int]]]) -> None:
        """Adds the plain items of which a passage holds enough words, by the cosine of word counts."""
        passage, number, others = passages(words, plain_index)
        # A match that lies across two passages has half of its words in one of them.
        least = REWORDED / 2 * np.minimum(held.sum(axis=0), PASSAGE)
        for start in range(0, len(others), 1000):
            some = slice(*np.searchsorted(passage, [start, start + 1000]))
            present = np.zeros((len(others[start : start + 1000]), len(plain_index)), np.float32)
            present[passage[some] - start, number[some]] = 1
            shared = present @ held
            size = present.sum(axis=1) + others[start : start + 1000]
            cosines = shared / np.sqrt(np.maximum(size, 1)[:, None] * (held**2).sum(axis=0))
            for i, j in zip(*np.nonzero(shared >= least), strict=True):
                best, places = found.get(plain[j], (0.0, []))
                places.append((start + int(i)) * PASSAGE // 2)
                found[plain[j]] = max(best, float(cosines[i, j])), places

    keyed = docs.select(F.col("doc_id").cast("bigint"), text_key(F.col("text")).alias("text_key"), "text")
    return keyed.mapInPandas(search, FOUND)


def may_hold(present: set[bytes], item: list[bytes]) -> bool:
    """Whether enough of an item's words occur at all; no common subsequence is longer."""
    return sum(map(present.__contains__, item)) >= REWORDED * len(item)


def best_match(item: list[bytes], words: list[bytes], places: list[int]) -> tuple[float, float] | None:
    """The shares of an item, and of its last words, in order around one of the given places.

    Of the places where these suffice for a leak, the best one counts; None without any.
    """
    best, done = None, -1
    for place in sorted(set(places)):
        if place < done:
            continue
        done = place + PASSAGE // 2
        around = words[max(0, place - len(item)) : place + PASSAGE + len(item)]
        if not may_hold(set(around), item):
            continue
        last = item[-ANSWER_WORDS:]
        common, answer = (common_subsequence(x, around) / len(x) for x in (item, last))
        if common >= WHOLE or common >= REWORDED and answer >= ANSWER:
            best = max(best or (common, answer), (common, answer))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item in every document that holds it.

    Items without words can't leak. Equal items are each reported. The benchmark goes to all
    tasks, in blocks of a fixed number of items; documents never do.
    """
    rows = benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator()
    items = [x for x in (Item(r["item_id"], folded(r["text"])) for r in rows) if x.words]
    found = []
    for start in range(0, len(items), ITEMS_AT_ONCE):
        block = items[start : start + ITEMS_AT_ONCE]
        index = {x: i for i, x in enumerate(sorted({x for item in block for x in item.words}))}
        counts, total = passage_counts(docs, index)
        weights = np.log((total + 1) / (counts + 1)) + 0.01
        index = {x: COMMON if counts[i] > COMMON_SHARE * total else i for x, i in index.items()}
        axes = latent_axes(docs, block, index, weights)
        space = Space(index, weights, float(np.log(total + 1)), axes)
        found.append(leaks(docs, block, space))
    if not found:
        return docs.sparkSession.createDataFrame([], FOUND)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that occur in documents."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).drop("text_key")
