"""Near-duplicate documents by SimHash, matched with a binary-trie self-join.

A fingerprint bit is 1 where more than half of a text's shingle hashes have
it. Fingerprints are the leaves of a binary trie; joining the trie with itself
walks pairs of nodes downwards, adds a differing bit wherever two nodes part,
and drops a pair once it has more differing bits than allowed.

Spark spreads the join. Of ``max_bits`` + 1 blocks of bits at least one agrees
in any two fingerprints that match, so the trie is walked once with each block
at its top, and every subtree below one block value is a piece of work. A
subtree with very many fingerprints is split again into pairs of its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from costlens.llm.components import component_roots
from costlens.llm.storage import stored
from costlens.llm.textblock import text_blocks

BITS = 64
SPLIT_BITS = 8
CHUNK_ROWS = 255  # the most rows whose bits fit a byte when added up


def text_fingerprint(words: list[bytes], shingle_words: int, seed: int) -> int:
    """The SimHash of one text's words; 0 without words."""
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest, space = xxhash.xxh64_intdigest, b" "
    shingles = map(space.join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype=np.uint64, count=len(words) - size + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(bits), CHUNK_ROWS):
        sums += np.add.reduce(bits[i : i + CHUNK_ROWS], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * sums > len(hashes), bitorder="little").view(np.uint64)[0])


def simhashes(docs: DataFrame, shingle_words: int = 3, seed: int = 42, text: str = "text") -> DataFrame:
    """``docs`` with the column ``simhash``, the signed form of 64 bits.

    Letters A to Z are lower-cased; a null text counts as empty and has the
    fingerprint 0; fewer words than a shingle make one shingle. A column named
    ``simhash`` is replaced.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for block in text_blocks(texts):
            data, bounds = block.data.tobytes().lower(), block.bounds.tolist()
            found += [text_fingerprint(data[a:b].split(), shingle_words, seed) for a, b in zip(bounds, bounds[1:])]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return docs.withColumn("simhash", fingerprint(F.col(text)))


def trie_matches(leaves: np.ndarray, frontier: list[np.ndarray], max_bits: int, most: int = 1 << 20) -> Iterator[tuple]:
    """Index pairs of sorted, distinct ``leaves`` that differ in 1 to ``max_bits`` bits.

    ``frontier`` holds pairs of trie nodes (first and end leaf of either, and
    the bits they differ in so far). Long frontiers are worked off in parts, so
    memory stays bounded however many leaves match.
    """
    ones = {}
    todo = [(BITS - 1, frontier)]
    while todo:
        bit, (a, a_end, b, b_end, apart) = todo.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = (i != j) & (np.bitwise_count(leaves[i] ^ leaves[j]) <= max_bits)
            yield i[near], j[near]
            a, a_end, b, b_end, apart = (x[~single] for x in (a, a_end, b, b_end, apart))
        if not len(a) or bit < 0:
            continue
        if len(a) > most:
            for part in np.array_split(np.arange(len(a)), 2):
                todo.append((bit, [x[part] for x in (a, a_end, b, b_end, apart)]))
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((leaves >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        a_mid = a_end - (ones[bit][a_end] - ones[bit][a])
        b_mid = b_end - (ones[bit][b_end] - ones[bit][b])
        same = a == b
        below = [(a, a_mid, b, b_mid, apart, None), (a_mid, a_end, b_mid, b_end, apart, None),
                 (a, a_mid, b_mid, b_end, apart + 1, None), (a_mid, a_end, b, b_mid, apart + 1, ~same)]
        parts = []
        for x, x_end, y, y_end, bits, wanted in below:
            keep = (x < x_end) & (y < y_end) & (bits <= max_bits) & ~((x == y) & (x_end - x == 1))
            parts.append([v[keep if wanted is None else keep & wanted] for v in (x, x_end, y, y_end, bits)])
        todo.append((bit - 1, [np.concatenate(v) for v in zip(*parts)]))


def spanning_links(size: int, pairs: Iterator[tuple]) -> list[tuple[int, int]]:
    """As few of the index pairs as keep together what all of them connect."""
    parent = list(range(size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    for i, j in pairs:
        for x, y in zip(i.tolist(), j.tolist()):
            a, b = root(x), root(y)
            if a != b:
                parent[max(a, b)] = min(a, b)
                kept.append((x, y))
    return kept


def _joined_subtrees(max_bits: int):
    """Match the subtrees of a partition, whose rows come sorted by subtree, node pair and rotated fingerprint."""
    def matched(rows: pa.Table) -> pa.RecordBatch:
        keys = [rows[c].to_numpy() for c in ("top", "pair")]
        side, leaves = rows["side"].to_numpy(), rows["rotated"].to_numpy().view(np.uint64)
        changes = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        first, end = np.concatenate(([0], changes)), np.concatenate((changes, [len(leaves)]))
        # Below a pair of different nodes the left node's leaves (side 0) come first, as they are the smaller ones.
        zeros = np.concatenate(([0], np.cumsum(side == 0)))
        split = first + zeros[end] - zeros[first]
        crossed = side[end - 1] == 1
        start = [np.where(crossed, x, y) for x, y in ((first, first), (split, end), (split, first), (end, end))]
        wanted = np.where(crossed, split > first, end - first > 1)
        start = [x[wanted] for x in start] + [np.zeros(int(wanted.sum()), dtype=np.int64)]
        links = spanning_links(len(leaves), trie_matches(leaves, start, max_bits))
        prints = rows["simhash"].to_numpy()
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[ends[:, 0]]), pa.array(prints[ends[:, 1]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < 200_000:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            top, pair = table["top"].to_numpy(), table["pair"].to_numpy()
            last = int(np.flatnonzero((top != top[-1]) | (pair != pair[-1]))[-1]) + 1 if top[0] != top[-1] or pair[0] != pair[-1] else 0
            if last:
                yield matched(table.slice(0, last))
            waiting, rows = table.slice(last).to_batches(), table.num_rows - last
        if rows:
            yield matched(pa.Table.from_batches(waiting).combine_chunks())

    return run


def near_links(prints: DataFrame, max_bits: int = 2, split_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``prints.simhash`` wherever 1 to ``max_bits`` bits differ.

    Chains are kept together, but links inside a subtree that add no new
    connection are left out, so a large group of near copies has about as many
    links as members.
    """
    width = BITS // (max_bits + 1)
    turns = [(i, F.when(F.lit(i * width == 0), F.col("simhash")).otherwise(
        F.shiftleft("simhash", i * width).bitwiseOR(F.shiftrightunsigned("simhash", BITS - i * width))))
        for i in range(max_bits + 1)]
    tops = prints.select("simhash", F.inline(F.array(*[F.struct(
        F.lit(i).alias("turn"), value.alias("rotated")) for i, value in turns])))
    tops = tops.withColumn("top", F.shiftrightunsigned("rotated", BITS - width) * (max_bits + 1) + F.col("turn"))
    # A subtree of one leaf has nothing to match; counts are combined before the shuffle.
    sizes = tops.groupBy("top").count().where("count > 1")
    tops = tops.join(sizes, "top")

    reach = [m for n in range(min(max_bits, SPLIT_BITS) + 1) for m in
             (sum(1 << b for b in bits) for bits in combinations(range(SPLIT_BITS), n))]
    node = F.shiftrightunsigned("rotated", BITS - width - SPLIT_BITS).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))
    others = F.transform(F.array(*[F.lit(m).cast("long") for m in reach]), lambda m: F.struct(
        (F.least(node, node.bitwiseXOR(m)) * (1 << SPLIT_BITS) + F.greatest(node, node.bitwiseXOR(m))).alias("pair"),
        (node > node.bitwiseXOR(m)).cast("int").alias("side")))
    whole = F.array(F.struct(F.lit(-1).cast("long").alias("pair"), F.lit(0).alias("side")))
    work = tops.select("top", "rotated", "simhash", F.inline(F.when(F.col("count") > split_rows, others).otherwise(whole)))
    ordered = F.col("rotated").bitwiseXOR(F.lit(-(1 << 63)))  # unsigned order
    return (work.repartition("top", "pair").sortWithinPartitions("top", "pair", ordered)
            .mapInArrow(_joined_subtrees(max_bits), "a long, b long").distinct())


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, text_crc, simhash, root, component_id) for every row of ``docs``; all texts of a group have the same ``root``."""
    signatures = stored(simhashes(docs.select("doc_id", "text"), shingle_words).select("doc_id", text_crc(), "simhash"), "simhash")
    prints = signatures.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = stored(component_roots(near_links(prints.select("simhash"), max_bits))
                   .select(F.col("node").alias("simhash"), "root"), "roots")
    linked = prints.join(roots, "simhash")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = roots.join(lowest, "root").select("simhash", "root", "component_id")
    named = prints.join(found, "simhash", "left").select("simhash", F.coalesce("root", "simhash").alias("root"), F.when(
        F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"))
    # Stored, so that a fingerprint which very many texts have can be split in the join.
    return signatures.join(stored(named, "groups"), "simhash").select("doc_id", "text_crc", "simhash", "root", "component_id")


def text_crc() -> Column:
    """Tells apart texts that share a doc_id."""
    return F.coalesce(F.crc32("text"), F.lit(-1).cast("long")).alias("text_crc")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs`` (columns doc_id and text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits. Texts without words all have the
    fingerprint 0 and are linked like any other. Rows without a doc_id take
    part; a component of such rows only has no component_id. Repeated rows are
    returned as often as they come. An empty table gives an empty one.
    """
    return near_groups(docs, shingle_words, max_bits).select("doc_id", "simhash", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    A document without a doc_id has no place in that order and stays. Different
    texts that share a doc_id are different documents: each stays unless it has a
    near copy that does. Where the same doc_id comes with the same text
    repeatedly, one row stays. Columns pass through, whatever their names.
    """
    groups = near_groups(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    later = groups.where("doc_id <> component_id").select("doc_id", "text_crc")
    # Near copies under the smallest doc_id of their group: all but one text go.
    clashing = groups.where("doc_id = component_id").groupBy("root", "doc_id").agg(
        F.min("text_crc").alias("first"), F.max("text_crc").alias("last")).where("first < last")
    same_id = groups.join(clashing, ["root", "doc_id"]).where("text_crc > first").select("doc_id", "text_crc")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_crc())
    kept = rows.where("doc_id IS NOT NULL").join(later.union(same_id).distinct(), ["doc_id", "text_crc"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text_crc"]).select("row.*").unionByName(docs.where("doc_id IS NULL"))
