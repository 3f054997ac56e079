"""Nearest neighbours of vectors by vantage-point trees.

The vectors are dealt into shards of a bounded size, and each shard is stored as one tree: a node
halves its vectors by their distance from a vantage point. A search goes through every tree, the
nearer half first. By the triangle inequality it can leave out halves that lie farther away than
the neighbours found so far.

Vectors take part if they have an id and hold finite numbers that are not all zero. Rows that
repeat an id count once, with the least of their vectors. Vectors are compared with those of the
same length only. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.session import cut_lineage

#: Vectors of a tree, and of a leaf, which is searched as a whole.
SHARD_ROWS, LEAF_ROWS = 8192, 256
#: Queries that go to all tasks at once; more are searched for in blocks.
QUERIES_AT_ONCE = 10_000
#: Pairs whose distance is worked out at once.
PAIRS_AT_ONCE = 100_000
TREE = "dimensions int, ids binary, vectors binary, vantages binary, bounds binary"
FOUND = "query_id bigint, vec_id bigint, score double"


class Tree(NamedTuple):
    """Vectors in the order of the leaves. Node 1 is the top; node n has the halves 2n and 2n + 1."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    #: Least and largest distance from the vantage point, in the nearer half and in the other. A leaf has none.
    bounds: np.ndarray


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Euclidean distances along the last axis, in double precision."""
    return np.sqrt(((one.astype(float) - other) ** 2).sum(axis=-1))


def grow(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> Tree:
    """The tree of some vectors."""
    nodes = 2 << math.ceil(math.log2(max(1, len(ids) / leaf_rows)))
    order = np.arange(len(ids))
    vantages, bounds = np.zeros((nodes, vectors.shape[1]), np.float32), np.full((nodes, 4), np.nan)

    def split(node: int, start: int, stop: int) -> None:
        if stop - start <= leaf_rows:
            return
        rows, middle = order[start:stop], (stop - start) // 2
        # A vector at the edge tells the others apart better than one in their midst.
        vantages[node] = vectors[rows[distance(vectors[rows], vectors[rows[0]]).argmax()]]
        away = distance(vectors[rows], vantages[node])
        nearest_first = np.argsort(away, kind="stable")
        order[start:stop], away = rows[nearest_first], away[nearest_first]
        bounds[node] = away[[0, middle - 1, middle, -1]]
        split(2 * node, start, start + middle)
        split(2 * node + 1, start + middle, stop)

    split(1, 0, len(ids))
    return Tree(ids[order], vectors[order], vantages, bounds)


class Nearest:
    """The nearest vectors found so far for some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wanted: int) -> None:
        self.queries, self.vectors, self.wanted = ids, vectors, wanted
        self.score = np.full((len(ids), wanted), np.inf)
        self.found = np.zeros((len(ids), wanted), np.int64)

    def search(self, tree: Tree, factor: float) -> None:
        """Goes through a tree.

        A half is left out if ``factor`` times the least distance that a vector in it can have is
        more than that of the last neighbour found. With a factor of 1 no neighbour is missed.
        """

        def visit(node: int, start: int, stop: int, at: np.ndarray) -> None:
            if np.isnan(tree.bounds[node, 0]):
                self.offer(tree.ids[start:stop], tree.vectors[start:stop], at)
                return
            away = distance(self.vectors[at], tree.vantages[node])
            low, inner, outer, high = tree.bounds[node]
            middle = start + (stop - start) // 2
            halves = (
                (2 * node, start, middle, np.maximum(low - away, away - inner)),
                (2 * node + 1, middle, stop, np.maximum(outer - away, away - high)),
            )
            nearer = away * 2 <= inner + outer
            for first, group in ((0, nearer), (1, ~nearer)):
                for child, begin, end, gap in (halves[first], halves[1 - first]):
                    able = group & (gap * factor <= self.score[at, -1] + 1e-9)
                    if able.any():
                        visit(child, begin, end, at[able])

        if len(self.queries):
            visit(1, 0, len(tree.ids), np.arange(len(self.queries)))

    def offer(self, ids: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> None:
        """Takes over those vectors that are nearer than what the queries `at` have."""
        some = max(1, PAIRS_AT_ONCE // len(ids))
        for start in range(0, len(at), some):
            self._offer(ids, vectors.astype(float), at[start : start + some])

    def _offer(self, ids: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> None:
        asked = self.vectors[at].astype(float)
        squares = (asked**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * asked @ vectors.T
        squares[self.queries[at][:, None] == ids] = np.inf
        last = self.score[at, -1] ** 2
        if len(ids) > self.wanted:
            last = np.minimum(last, np.partition(squares, self.wanted - 1)[:, self.wanted - 1])
        # These squares are rounded in another way than the distance, so those just above count too.
        row, column = np.nonzero((squares <= (last * (1 + 1e-9) + 1e-9)[:, None]) & (squares < np.inf))
        score = np.concatenate([self.score[at].ravel(), distance(asked[row], vectors[column])])
        found = np.concatenate([self.found[at].ravel(), ids[column]])
        row = np.concatenate([np.arange(len(at)).repeat(self.wanted), row])
        order = np.lexsort([found, score, row])
        first = np.searchsorted(row[order], np.arange(len(at)))
        best = order[first[:, None] + np.arange(self.wanted)]
        self.score[at], self.found[at] = score[best], found[best]


def comparable(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``embedding``) of the vectors that take part, one row an id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    part = finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>")).where(part)
    return rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def trees(vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The index: a row (``TREE``) per shard of `comparable` vectors."""

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for row in zip(batch.vec_id, batch.embedding, strict=True):
                shard = waiting.setdefault(len(row[1]), [])
                shard.append(row)
                if len(shard) == shard_rows:
                    yield stored(waiting.pop(len(row[1])))
        yield from map(stored, waiting.values())

    def stored(shard: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        ids, vectors = zip(*shard, strict=True)
        tree = grow(np.array(ids, np.int64), np.array(vectors, np.float32), leaf_rows)
        return pd.DataFrame([(tree.vectors.shape[1], *(x.tobytes() for x in tree))], columns=names)

    names = [x.split()[0] for x in TREE.split(", ")]
    return vectors.mapInPandas(plant, TREE)


def nearest(index: DataFrame, queries: DataFrame, wanted: int = 10, factor: float = 1.0) -> DataFrame:
    """The `wanted` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``index`` holds `trees`, ``queries`` are `comparable` vectors. A vector with the query's own id
    is never among its neighbours; of equal distances, the smaller id comes first. Each task keeps
    the best neighbours of all its trees, and these are merged. A ``factor`` above 1 searches
    faster and may miss neighbours. It helps little where all vectors are about equally far apart.
    """
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = index.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        found = found.unionByName(_search_block(index, part.toPandas(), wanted, factor))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(index: DataFrame, queries: pd.DataFrame, wanted: int, factor: float) -> DataFrame:
    """``FOUND`` of each task for the given queries."""
    asked = {
        int(size): (some.vec_id.to_numpy(np.int64), np.array(some.embedding.tolist(), np.float32))
        for size, some in queries.groupby(queries.embedding.map(len))
    }

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: Nearest(*x, wanted) for size, x in asked.items()}
        for batch in batches:
            for size, *parts in batch.itertuples(index=False):
                if size in best:
                    ids, vectors, vantages, bounds = map(np.frombuffer, parts, (np.int64, "<f4", "<f4", float))
                    tree = Tree(ids, vectors.reshape(-1, size), vantages.reshape(-1, size), bounds.reshape(-1, 4))
                    best[size].search(tree, factor)
        for part in best.values():
            row, rank = np.nonzero(part.score < np.inf)
            columns = {"query_id": part.queries[row], "vec_id": part.found[row, rank], "score": part.score[row, rank]}
            yield pd.DataFrame(columns)

    return index.mapInPandas(search, FOUND)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = comparable(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest(cut_lineage(trees(vectors)), vectors.where("vec_id % 100 = 0"))
