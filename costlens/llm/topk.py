"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers, and a block of them is stored by bit: one
bitmap over all rows for each bit of each attribute. A query's scores are then
sums of those bitmaps, shifted and added for many rows at once, and the best
rows are picked from the most significant bit of the sum downwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from costlens.llm.storage import stored
from costlens.session import fresh_dir

HELD_VALUES = 1 << 22  # numbers in an index block and in a group of queries: 65,536 vectors of 64 components


def bitmap(flags: np.ndarray) -> np.ndarray:
    """Packed flags, 64 to a word."""
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def row_numbers(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def signed_digits(value: int) -> list[tuple[int, bool]]:
    """``value`` as few added or subtracted powers of two: (exponent, subtracted)."""
    digits, power, negative = [], 0, value < 0
    value = abs(value)
    while value:
        if value & 1:
            below = value & 3 == 3
            digits.append((power, below != negative))
            value += 1 if below else -1
        value, power = value >> 1, power + 1
    return digits


class BitSlicedIndex:
    """Rows of integers, stored as one bitmap for each bit of each attribute."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.all = rows, bitmap(np.ones(len(rows), dtype=bool))
        shifted = rows - rows.min(axis=0)  # the same for every row, so the order of scores stays
        self.slices = [[bitmap(column >> bit & 1) for bit in range(int(column.max()).bit_length())] for column in shifted.T]
        self.opposite = [[~s for s in slices] for slices in self.slices]

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the rows' scores against ``query``, up to a constant, least significant first."""
        columns: list[list[np.ndarray]] = []
        for attribute, value in enumerate(query.tolist()):
            for power, subtracted in signed_digits(value):
                for bit, bits in enumerate((self.opposite if subtracted else self.slices)[attribute]):
                    while len(columns) <= power + bit:
                        columns.append([])
                    columns[power + bit].append(bits)
        sums = []
        for place, column in enumerate(columns):  # grows while carries go to new places
            carries = []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                column.append(either ^ c)
                carries.append((a & b) | (either & c))
            if len(column) == 2:
                a, b = column
                column = [a ^ b]
                carries.append(a & b)
            if carries:
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1] += carries
            sums.append(column[0] if column else np.zeros_like(self.all))
        return sums

    def best(self, query: np.ndarray, k: int, without: int = -1) -> np.ndarray:
        """The ``k`` rows with the highest scores, lower row numbers first among equals at the limit."""
        sure, open_ = np.zeros_like(self.all), self.all.copy()
        if without >= 0:
            open_[without >> 6] &= ~np.uint64(1 << (without & 63))
        for bits in reversed(self.score_slices(query)):
            high = sure | (open_ & bits)
            count = int(np.bitwise_count(high).sum())
            if count > k:
                open_ &= bits
            else:
                sure, open_ = high, open_ & ~bits
                if count == k:
                    break
        chosen = row_numbers(sure)
        return np.concatenate((chosen, row_numbers(open_)[: k - len(chosen)])) if len(chosen) < k else chosen


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, values, size): each component as floor(scale * x) of its double, and how many there are.

    Vectors that are null or empty or hold a null, infinite or undefined
    component, and rows without a vec_id, are left out. So are vectors with a
    component so large that a product with another such vector might not fit a
    long: in 64 dimensions, from about 1.5 million on. Of a repeated vec_id the
    smallest vector counts.
    """
    limit = F.sqrt(F.lit(2.0**62) / F.size("embedding")) / scale
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < limit))
    usable = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0").where(fits)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias(
        "values")).groupBy("vec_id").agg(F.min("values").alias("values")).withColumn("size", F.size("values"))


def by_size(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids, ascending, and values of the vectors of each length."""
    rows, found = rows.sort_by("vec_id").combine_chunks(), {}
    sizes = rows["size"].to_numpy()
    for size in np.unique(sizes).tolist():
        some = rows.filter(pa.array(sizes == size))
        values = np.concatenate([chunk.flatten().to_numpy() for chunk in some["values"].chunks])
        found[size] = some["vec_id"].to_numpy(), values.reshape(-1, size)
    return found


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about HELD_VALUES numbers."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch["values"].flatten())
        if count >= HELD_VALUES:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def searched(queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """Turn vectors into the ``k`` best of each block for each query; a block is indexed once for all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for size, (ids, values) in by_size(block).items():
                if size not in queries:
                    continue
                index, found = BitSlicedIndex(values), []
                for query_id, query in zip(*queries[size]):
                    own = int(np.searchsorted(ids, query_id))
                    best = index.best(query, k, own if own < len(ids) and ids[own] == query_id else -1)
                    found.append((np.full(len(best), query_id), ids[best], values[best] @ query))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products for every vector whose id ``every`` divides.

    Ties go to the smaller vec_id; fewer than ``k`` rows come back only if
    there are no more vectors. A query is compared with vectors of its own
    length, and not with itself. Vectors are dealt out once and stay where they
    are: queries go to them in groups of about HELD_VALUES numbers, and only
    each block's best rows are shuffled.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(quantised(vectors, scale).repartition(parts, "vec_id"), "vectors")
    queries = rows.where(F.col("vec_id") % every == 0)
    groups = max(1, ceil((queries.agg(F.sum("size")).first()[0] or 0) / HELD_VALUES))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    path = fresh_dir(spark, "nearest")
    for group in range(groups):
        asked = by_size(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow())
        best = rows.mapInArrow(searched(asked, k), "query_id long, vec_id long, score long").withColumn("rank", rank)
        best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)
