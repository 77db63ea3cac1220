"""Connected components of a link table, without gathering a node's neighbours anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlens.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node next to it."""
    near = _both_ways(links)
    if not larger:
        near = near.where("b < a")
    # The minimum is combined before the shuffle, so a node with very many neighbours is no single task's work.
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hung = near.join(lowest, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return hung.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b): the smallest node it reaches, itself included.

    Alternates large and small stars (Kiveris et al., 2014), which need about
    the logarithm of the longest chain in rounds. Null ends and loops count
    for nothing; an empty table gives an empty one.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = stored(_star(_star(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
