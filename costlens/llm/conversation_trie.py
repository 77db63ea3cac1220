"""The prefix tree of conversations: what they share, and what sharing saves.

Every distinct beginning of a conversation is a node. A node is known by a hash
of its turns with their positions, so the nodes of a conversation are a running
combination of its turns' hashes, and the parent of each is known without a search.

Sums over subtrees come from a centroid decomposition. How many turns lie below
a node is counted along with its conversations; by these weights the tree is cut
into components of bounded size. In a task, each component is split at its
centroid, again and again, and the total below every centroid is added to the
nodes on its way up to the component's top: each path is at most half as long a
piece as the one before it. Totals of whole components are passed to the
components above them in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from costlens.llm.storage import stored
from costlens.operators.positions import with_position

NODE, PARENT = ("a", "b"), ("pa", "pb")
SUMS = ("n_leaves", "saved_tokens")
NO_NODE = -1  # the parent of a top
RUN = 1024  # turns of one conversation that one window sees at once


def centroid_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` (one row for each node) summed over the subtree of each node; a top's parent is -1."""
    children = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents.tolist()):
        (tops if parent < 0 else children[parent]).append(node)
    parents, sums = parents.tolist(), values.copy()
    removed = [False] * len(parents)
    while tops:
        top = tops.pop()
        order = [top]
        for node in order:  # grows while it is read: the component from the top down
            order += [child for child in children[node] if not removed[child]]
        if len(order) == 1:
            continue
        sizes, totals = dict.fromkeys(order, 1), {node: values[node].copy() for node in order}
        centroid = top
        for node in reversed(order):
            if 2 * sizes[node] >= len(order):  # the first from below that holds half of the component
                centroid = node
                break
            sizes[parents[node]] += sizes[node]
            totals[parents[node]] += totals[node]
        below = totals[centroid]
        sums[centroid] += below - values[centroid]
        node = centroid
        while node != top:
            node = parents[node]
            sums[node] += below
        removed[centroid] = True
        tops += [child for child in children[centroid] if not removed[child]]
        if centroid != top:
            tops.append(top)
    return sums


def _component_sums(nodes: DataFrame, forest: Column) -> DataFrame:
    """``nodes`` with SUMS summed over subtrees within each component (p, q); ``forest`` says which ones share a task."""
    def summed(group: pd.DataFrame) -> pd.DataFrame:
        index = {node: i for i, node in enumerate(zip(*(group[c] for c in ("p", "q", *NODE))))}
        parents = [index.get(node, -1) for node in zip(*(group[c] for c in ("p", "q", *PARENT)))]
        group[list(SUMS)] = centroid_sums(np.array(parents, dtype=np.int64), group[list(SUMS)].to_numpy(np.int64))
        return group

    return nodes.groupBy(forest).applyInPandas(summed, nodes.schema)


def _passed_up(components: DataFrame) -> DataFrame:
    """What the nodes above components gain from them: SUMS by node."""
    return components.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])


def _raised(nodes: DataFrame, more: DataFrame) -> DataFrame:
    """``nodes`` with what ``_passed_up`` gives added to their own SUMS."""
    return nodes.join(more, [*NODE], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS}).select(nodes.columns)


def subtree_sums(nodes: DataFrame, beginnings: DataFrame, component_rows: int = 20_000) -> DataFrame:
    """``nodes`` with SUMS summed over each node's whole subtree.

    ``nodes`` has NODE, PARENT, conv_id, depth, weight (the rows of
    ``beginnings`` in the subtree) and SUMS; ``beginnings`` has the NODEs of every
    conversation with their depth. No component has more nodes than
    ``component_rows`` or the square root of all rows, whichever is larger.
    """
    heaviest = nodes.agg(F.max("weight")).first()[0] or 0
    limit = max(component_rows, isqrt(heaviest))
    # A light node's component is all that lies below the first light node on its way.
    heavy = stored(nodes.where(F.col("weight") > limit).select(*NODE), "trie-heavy")
    first_light = beginnings.join(heavy, [*NODE], "left_anti").groupBy("conv_id").agg(F.min_by(F.struct(*NODE), "depth").alias("top"))
    # Heavy nodes with the same multiple of the limit below them, and the same first conversation, lie on one path.
    part = F.floor(F.col("weight") / limit)
    is_heavy = F.col("weight") > limit
    placed = stored(nodes.join(first_light, "conv_id", "left").withColumns({
        "p": F.when(is_heavy, F.xxhash64("conv_id", part)).otherwise(F.col("top.a")),
        "q": F.when(is_heavy, F.xxhash64(part, "conv_id")).otherwise(F.col("top.b"))}).drop("top"), "trie-components")

    totals = placed.groupBy("p", "q", is_heavy.alias("is_heavy")).agg(
        F.min_by(F.struct(*PARENT), "depth").alias("above"), *[F.sum(c).alias(c) for c in SUMS]).select("p", "q", "is_heavy", "above.*", *SUMS)
    placed = _raised(placed, _passed_up(totals.where("NOT is_heavy")))
    if not heavy.isEmpty():
        # The components of heavy nodes form a tree themselves: about one for each ``limit`` rows, so it fits one task.
        paths = placed.where(is_heavy).groupBy("p", "q").agg(
            F.min_by(F.struct(*PARENT), "depth").alias("above"), *[F.sum(c).alias(c) for c in SUMS])
        owners = placed.where(is_heavy).select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.struct("p", "q").alias("owner"))
        tree = paths.select("p", "q", "above.*", *SUMS).join(owners, [*PARENT], "left").select(
            F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q"), F.col("p").alias("a"), F.col("q").alias("b"),
            *[F.coalesce(f"owner.{x}", F.lit(NO_NODE).cast("long")).alias(y) for x, y in zip("pq", PARENT)], F.struct(*PARENT).alias("above"), *SUMS)
        whole = _component_sums(tree.select("p", "q", *NODE, *PARENT, F.col("above.pa").alias("node_a"), F.col("above.pb").alias("node_b"), *SUMS), F.col("p"))
        placed = _raised(placed, _passed_up(whole.select(F.col("node_a").alias("pa"), F.col("node_b").alias("pb"), *SUMS)))
    forests = max(1, placed.count() // limit)
    return _component_sums(placed, F.pmod(F.xxhash64("p", "q"), F.lit(forests))).drop("p", "q")


def _ends_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the digest of the comma-joined conv_ids that end at each node, in ascending order.

    The ids pass in order through a task that holds one batch of them, so any number may end at one node.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def rows(done):
            return pa.RecordBatch.from_pydict({"a": [n[0] for n, _ in done], "b": [n[1] for n, _ in done], "ends_sha256": [d for _, d in done]},
                                              pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            done = []
            for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if (a, b) == node:
                    digest.update(b",%d" % conv_id)
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digests, "a long, b long, ends_sha256 string")


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, pa, pb, chars, length): every beginning of every conversation, the empty one included.

    ``a`` and ``b`` combine hashes of the turns so far; ``pa`` and ``pb`` are those of the beginning one turn shorter.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("h"), F.xxhash64(text, F.lit(1), role).alias("g"))
    said = with_position(said, [F.col(c).asc() for c in ("conv_id", "turn", "role", "h", "g")], "depth", group="conv_id")
    said = said.withColumns({"own_a": F.xxhash64("depth", "h", "g"), "own_b": F.xxhash64("g", "depth", "h"),
                             "run": F.floor((F.col("depth") - 1) / RUN)})
    # Runs of turns combine on their own, then those before each run are added: no conversation is one task's work.
    runs = said.groupBy("conv_id", "run").agg(F.bit_xor("own_a").alias("run_a"), F.bit_xor("own_b").alias("run_b"), F.max("depth").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "run", *[F.coalesce(F.bit_xor(f"run_{c}").over(earlier), F.lit(0)).alias(f"run_{c}") for c in NODE],
                       F.max("last").over(Window.partitionBy("conv_id")).alias("length"))
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    nodes = said.join(runs, ["conv_id", "run"]).withColumns(
        {c: F.bit_xor(f"own_{c}").over(so_far).bitwiseXOR(F.col(f"run_{c}")) for c in NODE}).withColumns(
        {f"p{c}": F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in NODE})
    columns = ("conv_id", "depth", *NODE, *PARENT, "chars", "length")
    lengths = runs.groupBy("conv_id").agg(F.max("length").alias("length"))
    none, zero = F.lit(NO_NODE).cast("long"), F.lit(0).cast("long")
    empty = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("pa"), none.alias("pb"), zero.alias("chars"),
        F.coalesce("length", zero).alias("length"))
    return nodes.select(*columns).unionByName(empty)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component_rows: int = 20_000) -> DataFrame:
    """One row for every distinct beginning of the conversations.

    Columns: conv_id (the smallest that begins so), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens (both of the subtree) and
    ends_sha256 (which conversations are exactly this one). ``saved_tokens`` counts
    the characters of shared turns that need not be stored or computed again.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more
    conv_ids, without turns. Turns come in order, nulls first, those with an equal
    number by role and then by a hash of their text. Null roles and texts are
    empty; rows without conv_id are left out. Other columns play no part. No
    conversations give no rows.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    beginnings = stored(conversation_beginnings(turns, ids), "trie-beginnings")
    # Grouping combines copies before the shuffle, so a beginning that all share is no single task's work.
    nodes = stored(beginnings.groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", *PARENT, "chars")], F.count("*").alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "trie-nodes")
    children = nodes.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, [*NODE], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    nodes = stored(subtree_sums(stored(nodes, "trie-values"), beginnings, component_rows), "trie-sums")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends_digests(beginnings.where("depth = length"))
    return nodes.join(parents, [*PARENT], "left").join(ends, [*NODE], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
