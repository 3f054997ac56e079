"""The tree of turns that conversations have in common, from the root on.

A node is a distinct sequence of first turns. Its members are the conversations that begin with it.
Conversations are sorted by their turns and dealt into shards, so a node's members stand next to each
other. A shard works through its conversations depth by depth: where a turn differs from that of the
conversation before, at this depth or an earlier one, a new node starts. Each shard also sees the
last conversation before it and the first one after it, so it knows which nodes reach beyond it and
counts nothing that another shard counts. The parts of such nodes are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstar.session import cut_lineage

#: Turns of a shard, about.
SHARD_TURNS = 500_000
#: Turns that are sorted by at once; shorter conversations are padded to a multiple of it.
SORTED_TURNS = 16
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint,"
    " n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
#: ``path`` names a node that reaches beyond its shard, ``parent_path`` such a parent. ``ends`` lists
#: the shard's conversations that end at such a node.
PART = f"{NODE}, shard int, path binary, parent_path binary, ends string"
NO_ENDS = hashlib.sha256().hexdigest()


def turn_ids(conversations: DataFrame) -> DataFrame:
    """A row per conversation: ``conv_id`` and ``turns``, with two hashes and the UTF-8 bytes of each.

    Turns are ordered by ``turn``, null first, and then by their hashes. A null role or text counts
    as empty. Rows without a ``conv_id`` belong to no conversation. Turns count as equal if both
    64-bit hashes are.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    turn = F.struct(
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, role).alias("other"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda x: x.dropFields("turn"))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


def in_order(conv: np.ndarray, start: np.ndarray, length: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The conversations sorted by their turns, a shorter one first, and then by id.

    The last turns are sorted by first; each sort keeps the order of the one before among equals.
    """
    order = np.argsort(conv, kind="stable")
    for first in reversed(range(0, length.max(initial=0), SORTED_TURNS)):
        longer = length[order] > first
        rows = order[longer]
        turn = first + np.arange(SORTED_TURNS)
        exists = turn < length[rows, None]
        place = np.where(exists, start[rows, None] + turn, 0)
        matrix = np.where(exists[:, :, None], marks[place], np.iinfo(np.int64).min).reshape(len(rows), -1)
        order = np.r_[order[~longer], rows[np.lexsort(matrix.T[::-1])]]
    return order


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes (``PART``) of a shard's conversations; those not ``inside`` only mark its ends."""
    length = rows.sizes.map(len).to_numpy(np.int64)
    start = np.cumsum(length) - length
    marks, sizes = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows.marks, rows.sizes))
    marks = marks.reshape(-1, 2)
    conv, inside = rows.conv_id.to_numpy(np.int64), rows.inside.to_numpy(bool)
    members = in_order(conv, start, length, marks)
    starts_node = np.arange(len(members)) == 0
    above = np.zeros(0, np.int64)
    paths = {x: hashlib.md5(usedforsecurity=False) for x in np.flatnonzero(~inside)}
    levels: list[pd.DataFrame] = []
    while inside[members].any():
        depth, own, node = len(levels), inside[members], np.cumsum(starts_node) - 1
        first = np.flatnonzero(starts_node)
        last = np.r_[first[1:], len(members)] - 1
        n_convs = np.add.reduceat(own.astype(np.int64), first)
        size = sizes[start[members[first]] + depth - 1] if depth else 0
        level = pd.DataFrame(
            {
                "conv_id": np.minimum.reduceat(np.where(own, conv[members], np.iinfo(np.int64).max), first),
                "depth": depth,
                "n_convs": n_convs,
                "n_children": 0,
                # The shard that holds a node's last member knows whether anything follows below it.
                "n_leaves": (own[last] & (length[members[last]] == depth)).astype(np.int64),
                # The shard that holds its first member counts the node itself.
                "saved_tokens": size * (n_convs - own[first]),
                "counted": own[first].astype(np.int64),
                "path": None,
                "ends": "",
            }
        )
        if depth:
            level["parent"] = above
        for i in np.flatnonzero(~own):
            row = members[i]
            if depth:
                paths[row].update(marks[start[row] + depth - 1].tobytes())
            level.at[node[i], "path"] = paths[row].digest()
        ending = np.flatnonzero(own & (length[members] == depth))
        if len(ending):
            groups = np.flatnonzero(np.diff(node[ending])) + 1
            texts = [",".join(map(str, x.tolist())) for x in np.split(conv[members[ending]], groups)]
            level.loc[np.unique(node[ending]), "ends"] = texts
        levels.append(level)
        deeper = length[members] > depth
        members, node = members[deeper], node[deeper]
        turn = marks[start[members] + depth]
        # A node that started above also starts here.
        differs = (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]).any(axis=1)
        starts_node = np.r_[True, differs][: len(members)]
        above = node[starts_node]
    return _added_up(levels)


def _added_up(levels: list[pd.DataFrame]) -> pd.DataFrame:
    """All levels as ``PART`` without the shard, each node with the sums of what lies below it."""
    for upper, lower in zip(levels[-2::-1], levels[:0:-1], strict=True):
        parent = lower.parent.to_numpy()
        for name, of in (("n_children", "counted"), ("n_leaves", "n_leaves"), ("saved_tokens", "saved_tokens")):
            total = upper[name].to_numpy(copy=True)
            np.add.at(total, parent, lower[of].to_numpy())
            upper[name] = total
        shared = upper.path.notna().to_numpy()[parent]
        lower["parent_path"] = np.where(shared, upper.path.to_numpy()[parent], None)
        lower["parent_conv_id"] = pd.array(upper.conv_id.to_numpy()[parent], "Int64")
        lower.loc[shared, "parent_conv_id"] = pd.NA
    levels[0]["parent_path"], levels[0]["parent_conv_id"] = None, pd.array([pd.NA], "Int64")
    nodes = pd.concat(levels, ignore_index=True)
    nodes = nodes[nodes.n_convs > 0].copy()
    whole = nodes.path.isna()
    nodes["ends_sha256"] = [hashlib.sha256(x.encode()).hexdigest() for x in nodes.ends]
    nodes.loc[~whole, "ends_sha256"] = None
    nodes.loc[whole, "ends"] = None
    return nodes


def shards(chats: DataFrame, shard_turns: int) -> DataFrame:
    """Conversations in shards by the order of their turns, each with the neighbours of its ends."""
    marks = F.flatten(F.transform("turns", lambda x: F.array(x["one"], x["other"])))
    rows = cut_lineage(chats.select("conv_id", marks.alias("marks"), F.col("turns.size").alias("sizes")))
    turns = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    count = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // shard_turns))
    # Copies of one conversation are dealt by their ids, so they need not stay together.
    dealt = rows.repartitionByRange(count, "marks", "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = cut_lineage(dealt)
    row = F.struct("marks", "conv_id", "sizes")
    # One row per shard.
    by_shard = Window.orderBy("shard")
    ends = dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    beyond = F.array(F.lag("last").over(by_shard), F.lead("first").over(by_shard))
    near = ends.select("shard", beyond.alias("beyond")).select("shard", F.explode("beyond").alias("row"))
    near = near.where("row is not null").select("shard", "row.*")
    both = dealt.withColumn("inside", F.lit(True)).unionByName(near.withColumn("inside", F.lit(False)))
    # A given number of partitions stays: small ones would be put together, but take long in Python.
    return both.repartition(count, "shard")


def joined_parts(parts: DataFrame) -> DataFrame:
    """The nodes that reach over several shards: ``NODE``, ``path`` and ``parent_path``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, total = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.path == path:
                    total.update(b",")
                else:
                    if path is not None:
                        done.append((path, total.hexdigest()))
                    path, total = row.path, hashlib.sha256()
                total.update(row.ends.encode())
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, total.hexdigest())], columns=["path", "ends_sha256"])

    # The ids of copies ascend from shard to shard, so the lists only need to follow each other.
    lists = parts.where("ends != ''").select("path", "shard", "ends")
    lists = lists.repartition("path").sortWithinPartitions("path", "shard")
    hashes = lists.mapInPandas(digest, "path binary, ends_sha256 string")
    sums = parts.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_path").alias("parent_path"),
        *[F.sum(x).alias(x) for x in COUNTS],
    )
    return sums.join(hashes, "path", "left").fillna(NO_ENDS, "ends_sha256")


def prefix_nodes(chats: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node (``NODE``) of the tree of some conversations in the form of `turn_ids`.

    ``conv_id`` is a node's smallest member, ``parent_conv_id`` its parent's (null for the root).
    ``n_leaves`` counts the nodes without children in its subtree, ``saved_tokens`` the bytes that
    its subtree need not hold twice, and ``ends_sha256`` is the hash of the members that end there.
    A conversation without turns ends at the root. Without conversations there are no nodes. The
    hashes of one conversation's turns must fit in a task.
    """

    def nodes(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        return shard_nodes(rows).assign(shard=key[0])[[x.split()[0] for x in PART.split(", ")]]

    parts = cut_lineage(shards(chats, shard_turns).groupBy("shard").applyInPandas(nodes, PART))
    joined = cut_lineage(joined_parts(parts.where("path is not null")))
    names = [x.split()[0] for x in NODE.split(", ")]
    rest = parts.where("path is null")
    known = rest.where("parent_path is null").select(names)
    # Only the nodes at the top reach over shards, and those below them look up their parent.
    below = rest.select(*names, "parent_path").where("parent_path is not null").drop("parent_conv_id")
    below = below.unionByName(joined.drop("path"))
    parents = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return known.unionByName(below.join(parents, "parent_path", "left").select(names))


def conversation_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tree of all conversations of a source folder."""
    return prefix_nodes(turn_ids(spark.read.parquet(f"{source_dir}/conversations.parquet")))
