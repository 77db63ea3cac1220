"""Packing of tokenized documents into sequences of a fixed length.

The plan is made on how many pieces there are of each length, which is a table
of at most ``length`` rows whatever the corpus. A sequence starts with the
longest piece left. If one, two or three lengths fill the gap exactly and are
still available, they are taken; otherwise the longest piece that fits goes in
and the new gap is tried. The same mix is then used as often as counts allow.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from costlens.llm.storage import stored
from costlens.llm.textblock import TextBlock, byte_table, range_places, text_blocks


WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how this BPE splits texts
MAYBE_SPACE = byte_table((*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3))  # first bytes of all white space


class Complements:
    """Which lengths available together make up a sum, kept while lengths run out."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        size = len(counts)
        self.pairs = np.zeros(size, dtype=np.int64)  # sum -> longer length of a pair, 0: none
        self.stale = np.ones(size, dtype=bool)

    def take(self, lengths: Counter, times: int) -> None:
        """Use up ``lengths`` that many times."""
        for length, n in lengths.items():
            self.left[length] -= n * times
            if self.left[length] < 2:
                self.stale |= True

    def pair(self, gap: int) -> int:
        """The longer of two available lengths that add up to ``gap``, or 0."""
        if self.stale[gap]:
            self.stale[gap] = False
            short = np.arange(1, gap // 2 + 1)
            both = (self.left[short] > 0) & (self.left[gap - short] > 0) & ((2 * short != gap) | (self.left[short] > 1))
            self.pairs[gap] = gap - short[both.argmax()] if both.any() else 0
        return int(self.pairs[gap])

    def fill(self, gap: int) -> list[int]:
        """One, two or three available lengths that add up to ``gap``, or none."""
        if self.left[gap] > 0:
            return [gap]
        if long := self.pair(gap):
            return [long, gap - long]
        for first in np.flatnonzero(self.left[1 : gap - 1])[::-1] + 1:
            rest = gap - int(first)
            if long := self.pair(rest):
                found = [int(first), long, rest - long]
                if all(self.left[k] >= n for k, n in Counter(found).items()):
                    return found
        return []


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Mixes of lengths and how often each is used, for ``counts[length]`` pieces and sequences of ``len(counts) - 1``."""
    index, plan, top = Complements(counts), [], len(counts) - 1
    while True:
        while top and not index.left[top]:
            top -= 1
        if not top:
            return plan
        mix, gap = [top], len(counts) - 1 - top
        index.left[top] -= 1  # while the gap is filled, this piece is taken
        index.stale |= index.left[top] < 2
        while gap:
            found = index.fill(gap) if gap else []
            if not found:
                fitting = np.flatnonzero(index.left[1 : gap + 1])
                if not len(fitting):
                    break
                found = [int(fitting[-1]) + 1]
            for length in found:
                index.left[length] -= 1
                index.stale |= index.left[length] < 2
            mix += found
            gap -= sum(found)
        used = Counter(mix)
        more = int(min(index.left[k] // n for k, n in used.items()))
        index.take(used, more)
        plan.append((mix, more + 1))


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: runs of ranks, by length and first rank."""

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(plan: list[tuple[list[int], int]]) -> Places:
        used, rows, sequence = Counter(), [], 0
        for mix, times in plan:
            offset = 0
            for length in mix:
                rows.append(((length << 44) + used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        return Places(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0) among equal ones."""
        key = (length.astype(np.int64) << 44) + rank
        run = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequence[run] + key - self.keys[run], self.offset[run]


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE with their ranks, which are their ids."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def bpe_encoder(ranks: dict[bytes, int], special_ids: Mapping[str, int] | None = None):
    """A function from a block of texts to all their token ids and each text's ``bounds`` in them.

    ``special_ids`` gives strings that are one token wherever they stand. A
    byte-level BPE never joins a word with the space-led word that
    follows. So the different words of a block are encoded once, in one go, and
    their ids put together by place.
    """
    import tiktoken

    specials = dict(special_ids or {})
    encoding = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=specials)
    token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = block.data, block.bounds
        spaces = np.flatnonzero(data[:-1] == 0x20)
        leading = spaces[~MAYBE_SPACE[data[spaces + 1]]]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[leading] = True
        begins[np.maximum(bounds - 1, 0)] = False  # a text's last byte leads nothing
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)

        # What opens a text has no space to part it from other words, and is encoded alone.
        raw, opens = data.tobytes(), data[starts[first]] != 0x20
        spans = list(zip(starts[first].tolist(), ends[first].tolist()))
        order = np.concatenate((np.flatnonzero(~opens), np.flatnonzero(opens)))
        led = b"".join(raw[a:b] for (a, b), alone in zip(spans, opens.tolist()) if not alone)
        ids = encoding.encode_ordinary(led.decode())
        for i in np.flatnonzero(opens).tolist():
            ids += encoding.encode_ordinary(raw[slice(*spans[i])].decode())
        ids = np.array(ids, dtype="<u4")
        word_ends = np.cumsum((ends - starts)[first][order])
        upto = np.searchsorted(np.cumsum(token_bytes[ids]), word_ends) + 1
        at, count = np.zeros(len(first), dtype=np.int64), np.zeros(len(first), dtype=np.int64)
        at[order], count[order] = np.concatenate(([0], upto[:-1])), np.diff(upto, prepend=0)

        counts = count[which]
        sums = np.concatenate(([0], np.cumsum(counts)))
        return ids[range_places(at[which], counts)], sums[np.searchsorted(starts, bounds)]

    def encode_with_specials(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = encode(block)
        raw = block.data.tobytes()
        found = {int(np.searchsorted(block.bounds, m.start(), side="right")) - 1 for m in special.finditer(raw)}
        if not found:
            return ids, ends
        # The few texts that hold such a string are encoded again, on their own.
        own = [ids[a:b] for a, b in zip(ends, ends[1:])]
        for i in found:
            text = raw[block.bounds[i]:block.bounds[i + 1]].decode()
            own[i] = np.array(encoding.encode(text, allowed_special="all"), dtype="<u4")
        return np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))

    special = re.compile(b"|".join(re.escape(s.encode()) for s in specials))
    return encode_with_specials if specials else encode


def token_pieces(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 0,
                 special_ids: Mapping[str, int] | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and a closing ``end_id``, cut if longer than ``length``.

    Only the first piece of a cut document is shorter than ``length``. A null
    text is empty and has the closing id only.
    """
    ranks = read_ranks(rank_file)  # on the driver, so executors need no copy of the file
    piece_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, end = bpe_encoder(ranks, special_ids), np.array([end_id], dtype="<u4").tobytes()
        for texts in batches:
            out = []
            for block in text_blocks(texts):
                ids, bounds = encode(block)
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    own, count = ids[a:b].tobytes() + end, b - a + 1
                    cuts = [0, *range(count % length or length, count + 1, length)]
                    out.append([{"start": i, "length": j - i, "ids_crc32": zlib.crc32(own[4 * i : 4 * j])}
                                for i, j in zip(cuts, cuts[1:])])
            yield pa.array(out, piece_type)

    cut = docs.select("doc_id", pieces(F.col("text")).alias("pieces"))
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def packed_sequences(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 0,
                     special_ids: Mapping[str, int] | None = None) -> DataFrame:
    """Pieces of all ``docs`` with the sequence_id they go to and their offset there, gapless from 0.

    Repeated rows are packed as often as they come, rows without a doc_id too.
    An empty table gives an empty one.
    """
    pieces = stored(token_pieces(docs, rank_file, length, end_id, special_ids), "pieces")
    # Equal lengths are numbered in shares, since one length may hold a large part of all pieces.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").count()
    counts = np.zeros(length + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most a row for each length
        counts[row["length"]] = row["n"]
    places = Places.of(plan_sequences(counts))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in places.find(lengths.to_numpy(), ranks.to_numpy())],
                                          names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "share"])
    return ranked.withColumn("at", place("length", F.col("rank") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.*")
