"""Ranked lexical search the other way round: the documents stream past the queries.

The queries' terms form an inverted index that every task holds. Each document's term counts run
through it and give the document's score for all queries at once; a heap of bounded size keeps the
best documents of each query, and the tasks' heaps are merged at the end. Documents are read twice,
first for the statistics of the whole corpus, and never shuffled.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.llm.license_scan import words_of

#: Terms of the queries that go to all tasks at once; more are searched for in blocks.
TERMS_AT_ONCE = 500_000
#: Stands for the id of documents without one, which come after all others.
NO_ID = 2**63 - 1
FOUND = "place int, item_id bigint, doc_id bigint, score bigint"


class Index(NamedTuple):
    """Postings of all terms in a row: those of term t start at ``starts[t]``."""

    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the documents that hold each indexed term."""

    documents: int
    terms: int
    holding: np.ndarray


def inverted(items: list[list[bytes]]) -> Index:
    """The index of the terms of some items."""
    postings = sorted((x, i, n) for i, words in enumerate(items) for x, n in Counter(words).items())
    terms = {x: i for i, x in enumerate(dict.fromkeys(x for x, _, _ in postings))}
    numbers = np.array([(terms[x], i, n) for x, i, n in postings], np.int64).reshape(-1, 3)
    return Index(terms, np.searchsorted(numbers[:, 0], np.arange(len(terms) + 1)), numbers[:, 1], numbers[:, 2])


def term_counts(text: str | None, terms: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """How many terms a text has; the numbers of the indexed ones among them and their counts."""
    words = words_of(text)
    counts = Counter(words)
    held = np.array([(terms[x], counts[x]) for x in counts.keys() & terms.keys()], np.int64).reshape(-1, 2)
    return len(words), held[:, 0], held[:, 1]


def corpus_statistics(docs: DataFrame, terms: dict[bytes, int]) -> Corpus:
    """Counts over all documents; only sums, one per indexed term, reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch.text:
                size, held, _ = term_counts(text, terms)
                total[held] += 1
                total[-2:] += size > 0, size
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(len(terms) + 2, np.int64)
    rows = docs.select("text").mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        total[row["term"]] = row["n"]
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


def scores(
    size: int, held: np.ndarray, counts: np.ndarray, index: Index, weights: np.ndarray, corpus: Corpus
) -> np.ndarray:
    """The score of a document for every item, in whole numbers.

    A term counts more the rarer it is, and less with each repetition in a long document.
    """
    length = 75 + 25 * size * corpus.documents // corpus.terms
    values = weights[held] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
    many = index.starts[held + 1] - index.starts[held]
    postings = np.arange(many.sum()) + np.repeat(index.starts[held] - np.cumsum(many) + many, many)
    total = np.zeros(index.items.max(initial=-1) + 1, np.int64)
    np.add.at(total, index.items[postings], np.repeat(values, many) * index.repeats[postings])
    return total


def best_documents(docs: DataFrame, items: list[tuple[int, int, list[bytes]]], wanted: int) -> DataFrame:
    """``FOUND``: from each task, its best documents for some items (place, item_id, terms)."""
    index = inverted([words for _, _, words in items])
    corpus = corpus_statistics(docs, index.terms)
    weights = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * corpus.holding + 1))).astype(np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        # The score that a document needs to enter each heap; equal ones may, by their id.
        least = np.ones(len(items), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.doc_id.tolist(), batch.text, strict=True):
                size, held, counts = term_counts(text, index.terms)
                if not len(held):
                    continue
                total = scores(size, held, counts, index, weights, corpus)
                for i in np.flatnonzero(total >= least[: len(total)]).tolist():
                    entry = int(total[i]), -doc_id
                    if len(heaps[i]) < wanted:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == wanted:
                        least[i] = heaps[i][0][0]
        rows = [
            (*item[:2], None if order == -NO_ID else -order, score)
            for item, heap in zip(items, heaps, strict=True)
            for score, order in heap
        ]
        # As objects, since a missing id would turn the others into floats.
        yield pd.DataFrame(rows, columns=["place", "item_id", "doc_id", "score"], dtype=object)

    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInPandas(search, FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, wanted: int = 20) -> DataFrame:
    """The `wanted` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores rank by ascending doc_id, documents without an id last. A null text has no terms,
    and documents without a term of an item are not in its list. Repeated items and documents each
    count as rows of their own. Empty tables give no rows.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    block: list[tuple[int, int, list[bytes]]] = []
    size = 0
    listed = items.select(F.col("item_id").cast("bigint"), "text").orderBy("item_id", "text").toLocalIterator()
    for place, row in enumerate(listed):
        words = words_of(row["text"])
        if block and size + len(words) > TERMS_AT_ONCE:
            found, block, size = found.unionByName(best_documents(docs, block, wanted)), [], 0
        block.append((place, row["item_id"], words))
        size += len(words)
    if block:
        found = found.unionByName(best_documents(docs, block, wanted))
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{source_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return ranked_documents(docs, items)
