"""Distributed row numbering in a global sort order.

A ``row_number()`` window without ``partitionBy`` moves every row into one
task. Reports that number raw rows (drill-down tables, dimension lists) use
this instead: range-partition and sort the rows across many tasks, count the
rows of each partition (one small row per partition), turn the counts into
offsets, and add each row's index inside its sorted partition.

The sorted rows are stored once with their partition and index. Sorting twice,
for the counts and for the rows, could cut the ranges differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import checkpointed

_PID = "__pid"
_LOCAL = "__local"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None, group: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    With ``group``, positions restart at 1 for each value of that column, which
    must be the first sort key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn(_PID, F.spark_partition_id())
    ordered = ordered.withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    ordered = checkpointed(ordered)
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a proven bound, so the offsets are broadcast.
    offsets = counts.select(
        _PID, (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    out = ordered.join(F.broadcast(offsets), _PID).withColumn(
        name, F.coalesce(F.col("__off"), F.lit(0)) + F.col(_LOCAL) + 1)
    if group is not None:
        firsts = out.groupBy(group).agg(F.min(name).alias("__first"))
        out = out.join(firsts, group).withColumn(name, F.col(name) - F.col("__first") + 1).drop("__first")
    return out.drop(_PID, _LOCAL, "__off")


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows of an already bounded result (a top-k list or a few months)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
