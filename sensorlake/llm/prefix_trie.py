"""A trie of shared conversation openings.

Conversations that start with the same turns share a path from the root, so the
trie tells how often an opening recurs and how many words need no second encoding.

Distinct conversations are sorted and cut into ranges. Every range builds a ternary
search tree over its own dictionary of turns, the median conversation first, which
keeps the tree balanced. Only nodes on the paths of a range's first and last
conversation can continue in another range; those few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from sensorlake.llm.storage import saved

#: Turns that one range's tree holds on average.
TURNS_PER_RANGE = 250_000
#: Ids that are joined into one text before a group's digest runs over them.
IDS_TOGETHER = 1_000
WORD = r"[^\x20\x09-\x0D]+"
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, words long, path long, key binary, parent binary")


class SearchTree:
    """Trie nodes numbered from the root (0); the children of one node form a binary search tree.

    A node is created after its parent, so one pass from the last node to the first
    sums up subtrees. 0 also means "none" in ``low``, ``high`` and ``down``.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.up, self.depth, self.words = [-1], [0], [0], [0], [0], [0], [0]

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes from the root to the end of these turns."""
        node, nodes = 0, [0]
        for turn, n in zip(turns, words):
            link, at, place = self.down, self.down[node], node
            while at and self.turn[at] != turn:
                link, place = (self.low if turn < self.turn[at] else self.high), at
                at = link[at]
            if not at:
                at = link[place] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.up, node),
                                      (self.depth, self.depth[node] + 1), (self.words, n)):
                    column.append(value)
            nodes.append(at)
            node = at
        return nodes


def _median_first(n: int) -> Iterator[int]:
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``turns, words, conversations, smallest id, digest of all ids`` from sorted rows of joined ids."""
    row, digest = None, None
    for batch in batches:
        for turns, words, n, first, ids in zip(batch.turns, batch.words, batch.n, batch["first"], batch.ids):
            if row and row[0] == turns:
                digest.update(b"," + ids.encode())
                row = (turns, words, row[2] + n, min(row[3], first))
                continue
            if row:
                yield *row, digest.hexdigest()
            row, digest = (turns, words, n, first), hashlib.sha256(ids.encode())
    if row:
        yield *row, digest.hexdigest()


def _range_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finished nodes of one range, and what it knows of nodes that other ranges may share."""
    found = list(_distinct(batches))
    if not found:
        return
    tree, ends = SearchTree(), {}
    marks = np.frombuffer(b"".join(row[0] for row in found), "S16")
    coded = np.unique(marks, return_inverse=True)[1].tolist()
    starts = np.cumsum([0] + [len(row[0]) // 16 for row in found]).tolist()
    for i in _median_first(len(found)):
        nodes = tree.insert(coded[starts[i]:starts[i + 1]], found[i][1].tolist())
        ends[nodes[-1]] = found[i][2:]
        if i == 0:
            first_path = nodes
        if i == len(found) - 1:
            last_path = nodes

    size = len(tree.turn)
    shared = np.zeros(size, bool)
    shared[first_path] = shared[last_path] = True
    open_nodes = shared.tolist()
    members, smallest = [0] * size, [np.iinfo(np.int64).max] * size
    children, leaves, savings = [0] * size, [0] * size, [0] * size
    for node, (n, first, _) in ends.items():
        members[node], smallest[node] = n, first
    for node in range(size - 1, -1, -1):
        if not open_nodes[node]:
            leaves[node] += not tree.down[node]
            savings[node] += (members[node] - 1) * tree.words[node]
        if node:
            up = tree.up[node]
            members[up] += members[node]
            smallest[up] = min(smallest[up], smallest[node])
            children[up] += not open_nodes[node]
            leaves[up] += leaves[node]
            savings[up] += savings[node]

    keys = {}
    for nodes, row in ((first_path, found[0]), (last_path, found[-1])):
        key = b""
        for depth, node in enumerate(nodes):
            if depth:
                key = hashlib.sha256(key + row[0][16 * depth - 16:16 * depth]).digest()[:16]
            keys[node] = key
    up, smallest = np.array(tree.up), np.array(smallest)
    table = pd.DataFrame({
        "depth": tree.depth, "conv_id": smallest, "parent_conv_id": smallest[up], "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_tokens": savings, "ends_sha256": [ends[i][2] if i in ends else None for i in range(size)],
        "words": tree.words, "path": pd.array([None] * size, "Int64"), "key": [keys.get(i) for i in range(size)],
        "parent": [keys.get(i) if node else None for node, i in enumerate(tree.up)]})
    yield table[~shared]
    path = 2 * TaskContext.get().partitionId()
    yield table.iloc[first_path].assign(path=path)
    if last_path != first_path:
        last = table.iloc[last_path].assign(path=path + 1)
        again = np.isin(last_path, first_path)
        last.loc[again, ["n_convs", "n_children", "n_leaves", "saved_tokens"]] = 0
        yield last


def _merged(nodes: DataFrame) -> DataFrame:
    """Nodes shared by several ranges, each once, with their whole subtrees."""
    parts = nodes.where("key is not null")
    sums = parts.groupBy("key").agg(
        F.min("path").alias("owner"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    sums = saved(sums, "shared-nodes")
    children = sums.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    parents = sums.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    sums = saved(
        sums.join(children, "key", "left").join(parents, "parent", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
        .withColumn("saving", (F.col("n_convs") - 1) * F.col("words")).drop("more"), "shared-nodes")
    # Each node counts on one of the paths that hold it; what lies below it there belongs to its subtree.
    own = lambda c: F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(
        Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0))
    below = (parts.select("path", "key", "depth").join(sums.select("key", "owner", "leaf", "saving"), "key")
             .select("key", own("leaf").alias("leaf"), own("saving").alias("saving"))
             .groupBy("key").agg(F.sum("leaf").alias("more_leaves"), F.sum("saving").alias("more_saved")))
    return (sums.join(below, "key").withColumn("n_leaves", F.col("n_leaves") + F.col("more_leaves"))
            .withColumn("saved_tokens", F.col("saved_tokens") + F.col("more_saved")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``; the turns of a conversation follow
    ``turn``, null first, ties in an order that depends on their content alone. Null
    roles and texts are empty, repeated rows are turns of their own, and turns without
    a ``conv_id`` belong to no conversation. ``conversations`` may add ``conv_id``
    values that count although they have no turns. Without any conversation there is
    no row. Other columns are not read.

    Returned are ``conv_id`` (the smallest conversation with this opening), ``depth`` (its
    number of turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of repeated turns in the subtree) and ``ends_sha256``, the
    digest of the comma-joined ids of all conversations that end here. The opening
    itself is the first ``depth`` turns of ``conv_id``. A conversation travels as one row
    of 16 bytes a turn.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.substring(F.sha2(content, 256), 1, 32).alias("mark"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.unhex(F.array_join("said.mark", "")).alias("turns"), F.col("said.words").alias("words"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    same = saved(whole.groupBy("turns", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids")), "conversations")
    total = same.agg(F.sum(F.size("words"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TURNS_PER_RANGE))
    nodes = saved(same.repartitionByRange(ranges, "turns").sortWithinPartitions("turns", "block")
                  .mapInPandas(_range_nodes, NODE), "trie-nodes")

    shared = saved(_merged(nodes), "shared-nodes")
    parents = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("whole_parent"))
    inner = nodes.where("key is null")
    below_shared = inner.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("whole_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")]
    return (inner.where("parent is null").select(columns).unionByName(below_shared.select(columns))
            .unionByName(shared.select(columns)))
