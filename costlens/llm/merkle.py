"""A manifest that proves the rows of a dataset: one Merkle tree for each group of rows, joined by one above them.

The rows of a group lie in order, and so do the nodes of every level. Windows
look a fixed number of rows back and ahead for a node's sibling: a node stands on
its first row, so its sibling on the next level stands twice as far away. What
slot a node has in its run of two, and whether the run is full, masks those
columns; the first child's row then hashes the parent.

Aligned blocks of rows hold whole subtrees. Each block is a window partition of
its own, and the nodes on top of the blocks go through the same step again, so
no group of rows, however large, is one task's work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from costlens.llm.storage import stored
from costlens.operators.positions import with_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 8
NO_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read the same; '-' for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings of ``path``, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _block_trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``top``, on each block's first row, and ``path``, each row's siblings up to there.

    ``nodes`` has tree, at (from 0), size (the nodes of the tree) and node.
    """
    block = Window.partitionBy("tree", F.shiftright("at", BLOCK_LEVELS)).orderBy("at")
    columns = nodes.columns
    level = nodes.withColumn("node0", F.col("node"))
    for i in range(BLOCK_LEVELS):
        node, apart = F.col(f"node{i}"), 1 << i
        second = F.col("at").bitwiseAND(F.lit(apart).cast("long")) != 0
        level = level.withColumns({"before": F.lag(node, apart).over(block), "after": F.lead(node, apart).over(block)})
        left = F.when(second, F.col("before"))
        right = F.when(~second, F.col("after"))
        unfinished = F.lit(apart) < F.col("size")  # else this level is the root already
        parent = F.when(unfinished, digest(node, F.coalesce(right, F.lit("")))).otherwise(node)
        step = F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))
        level = level.withColumns({f"step{i}": F.when(unfinished, F.array(step)).otherwise(F.array().cast(NO_PATH)),
                                   f"node{i + 1}": F.when(~second, parent)}).drop("before", "after")
    # Back down: a second child takes the rest of its path from the first child's row.
    level = level.withColumn("path", F.array().cast(NO_PATH))
    for i in reversed(range(BLOCK_LEVELS)):
        second = F.col("at").bitwiseAND(F.lit(1 << i).cast("long")) != 0
        level = level.withColumn("above", F.lag("path", 1 << i).over(block)).withColumn(
            "path", F.concat(f"step{i}", F.when(second, F.col("above")).otherwise(F.col("path"))))
    return level.select(*columns, F.col(f"node{BLOCK_LEVELS}").alias("top"), "path")


def _trees(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """(``nodes`` with their whole ``path``, (tree, node) of the roots); ``largest`` is the size of the largest tree."""
    blocks = _block_trees(nodes)
    tops = blocks.where(F.col("at") % (1 << BLOCK_LEVELS) == 0).select(
        "tree", F.shiftright("at", BLOCK_LEVELS).alias("at"), F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"), F.col("top").alias("node"))
    tops = stored(tops, "merkle-tops")
    if largest <= 1 << BLOCK_LEVELS:
        return blocks.drop("top"), tops.select("tree", "node")
    upper, roots = _trees(tops, -(-largest >> BLOCK_LEVELS))
    upper = upper.select("tree", F.col("at").alias("block"), F.col("path").alias("above"))
    whole = blocks.withColumn("block", F.shiftright("at", BLOCK_LEVELS)).join(upper, ["tree", "block"])
    return whole.withColumn("path", F.concat("path", "above")).drop("block", "above", "top"), roots


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", order: str = "doc_id",
                     received: Mapping[str, Column] | None = None) -> DataFrame:
    """The place of every row in the dataset's Merkle tree, and whether the row as ``received`` still belongs there.

    Columns: ``order``, leaf, subroot (of its group), root, path (the siblings
    from the leaf to the root), folded_root and verified. ``received`` gives
    fields as another copy has them; their row is folded with the siblings of the
    manifest and is ``verified`` if that gives the root.

    Rows of a group come in the order of ``order``, nulls first, then of their
    digests; repeated rows are leaves of their own. Groups come in the order of
    their bytes, null first. A group of one row has its leaf as subroot. An empty
    table gives no rows. Other columns of ``docs`` play no part.
    """
    claimed = [(received or {}).get(name, F.col(name)) for name in fields]
    # "" for null sorts before every other group.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(F.col(order).alias("key"), tree.alias("tree"), row_digest(*map(F.col, fields)).alias("node"),
                         row_digest(*claimed).alias("claimed"))
    leaves = with_position(leaves, [F.col("tree").asc(), F.col("key").asc(), F.col("node").asc()], "at", group="tree")
    # Counted over the documents, where groups are combined before the shuffle.
    sizes = stored(docs.groupBy(tree.alias("tree")).agg(F.count("*").alias("size")), "merkle-groups")
    largest, groups = sizes.agg(F.max("size"), F.count("*")).first()
    leaves = leaves.join(sizes, "tree").withColumn("at", F.col("at") - 1)
    proved, subroots = _trees(leaves, largest or 0)

    ranked = with_position(subroots.withColumnRenamed("tree", "group"), [F.col("group").asc()], "at")
    above, root = _trees(ranked.select(F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), F.lit(groups).cast("long").alias("size"), "node", "group"), groups)
    above = above.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("above"), root.select("node").scalar().alias("root"))
    path = F.concat("path", "above")
    whole = proved.join(above, "tree").select("*", path.alias("whole")).withColumn("folded_root", folded(F.col("claimed"), F.col("whole")))
    return whole.select(F.col("key").alias(order), F.col("node").alias("leaf"), "subroot", "root", F.col("whole").alias("path"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
