"""Repeated passages across documents, by a sparse suffix array.

Only suffixes that start at a minimiser are kept: the word whose five-word
hash is the smallest of a window. Equal passages of ``min_words`` words hold
the same minimiser at the same place. Sorted by their words, suffixes that
begin alike stand next to each other, and comparing neighbours tells how many
words a suffix shares at most with any other document. From there a match
grows: to the right as far as a neighbour agrees, and to the left word by word,
for as long as an earlier document has all words of the passage that starts
there. Those words are compared by a hash, so a passage's first document is
found whatever else its neighbours share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from costlens.llm.storage import stored
from costlens.llm.textblock import range_places, text_blocks, window_hashes

GRAM = 5
SUFFIXES = "words binary, doc_id long, text_crc long, start int, before int, passages array<int>"


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``window`` is the number of five-word runs that a minimiser is chosen from:
    a wide one keeps fewer suffixes, with fewer words that all must share.
    """

    min_words: int = 50
    window: int = 25

    @property
    def least_shared(self) -> int:
        """How many words from its minimiser on a passage has at least."""
        return self.min_words - self.window + 1


def sparse_suffixes(rule: Passages):
    """Turn texts into their suffixes at minimisers.

    ``words`` has a byte of each word's hash for the suffix's first ``min_words``
    words: equal words have equal bytes, so alike suffixes sort together. The
    passages that the minimiser was chosen for start at consecutive words, from
    ``start`` on, which is ``before`` words ahead of it; ``passages`` has a hash
    of each.
    """
    def suffixes(ids: np.ndarray, block) -> pa.RecordBatch:
        starts, ends, owned = block.words()
        words = block.hashes(starts, ends)
        hashes = window_hashes(words, rule.min_words)
        owner = np.repeat(np.arange(len(block)), np.diff(owned))[: len(hashes)]
        whole = np.flatnonzero(np.arange(len(hashes)) + rule.min_words <= owned[owner + 1])
        lowest = np.zeros(0, dtype=np.int64)
        if len(whole):
            grams = np.lib.stride_tricks.sliding_window_view(window_hashes(words, GRAM), rule.window)
            lowest = grams[: len(hashes)].argmin(axis=1)[whole] + whole
        first = np.flatnonzero(np.diff(lowest, prepend=-1))  # the lowest of equal ones is the first, so they ascend
        chosen, start, owner = lowest[first], whole[first], owner[whole[first]]
        data, bounds = block.data, block.bounds
        crc = np.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.int64)
        # Words behind the text's end may follow: they can make a shared beginning longer, never shorter.
        codes = np.append((words >> np.uint64(56)).astype(np.uint8), np.zeros(rule.min_words, dtype=np.uint8))
        codes = np.lib.stride_tricks.sliding_window_view(codes, rule.min_words)[chosen]
        places = np.arange(len(chosen) + 1, dtype=np.int32) * rule.min_words
        # Half of each hash is enough: passages are only told apart where the suffixes begin alike.
        short = (hashes[whole] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(places), pa.py_buffer(codes.tobytes())]),
            pa.array(ids[owner]), pa.array(crc[owner]), pa.array((start - owned[owner]).astype(np.int32)),
            pa.array((chosen - start).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.append(first, len(whole)).astype(np.int32)), pa.array(short))],
            ["words", "doc_id", "text_crc", "start", "before", "passages"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch["doc_id"].to_numpy(), 0
            for block in text_blocks(batch["text"]):
                yield suffixes(ids[first : first + len(block)], block)
                first += len(block)

    return run


def most_shared(codes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How many words each of some sorted suffixes shares at most with another document's.

    The suffixes that begin most alike are neighbours. Rows of one document in
    a row look beyond each other; those at either end may have any neighbour,
    so they count as sharing everything.
    """
    size = codes.shape[1]
    equal = codes[1:] == codes[:-1]
    shared = np.concatenate(([size], np.where(equal.all(axis=1), size, equal.argmin(axis=1)), [size]))
    first = np.flatnonzero(np.concatenate(([True], document[1:] != document[:-1])))
    after = np.append(first[1:], len(codes))
    return np.repeat(np.maximum(shared[first], shared[after]), after - first)


def grown_matches(rule: Passages):
    """Leave of sorted suffixes those that begin like a neighbour, with the passages that end within the shared words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, lists = batch["words"], batch["passages"]
            begin = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset]
            codes = np.frombuffer(words.buffers()[2], dtype=np.uint8)[begin : begin + len(words) * rule.min_words]
            shared = most_shared(codes.reshape(-1, rule.min_words), batch["doc_id"].to_numpy())
            bounds = lists.offsets.to_numpy().astype(np.int64)
            # The first passage reaches min_words - before words into the suffix, each later one a word further.
            within = np.clip(shared - rule.min_words + batch["before"].to_numpy() + 1, 0, np.diff(bounds))
            passages = lists.values.take(pa.array(range_places(bounds[:-1], within)))
            offsets = pa.array(np.concatenate(([0], np.cumsum(within))).astype(np.int32))
            grown = batch.set_column(batch.schema.get_field_index("passages"), "passages", pa.ListArray.from_arrays(offsets, passages))
            yield grown.filter(pa.array(within > 0))

    return run


def repeated_passages(docs: DataFrame, rule: Passages = Passages()) -> DataFrame:
    """(doc_id, text_crc, start_word, n_words, kept_in): passages that an earlier document holds too.

    Documents are ordered by doc_id. A passage stays in the first document
    that has it, named by ``kept_in``, and is returned for every later one;
    repetition inside one document is no matter. Passages that follow each
    other word by word are merged if the same document keeps them, so it holds
    all ``min_words`` words in a row of each result; results that different
    documents keep can overlap. Null texts, texts of fewer than ``min_words``
    words and rows without a doc_id have none; rows that repeat a doc_id and
    its text are one document.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    suffixes = texts.mapInArrow(sparse_suffixes(rule), SUFFIXES)
    order = ("words", "doc_id", "text_crc", "start")
    # Ranges include the document, so a passage found everywhere is spread over many tasks.
    shared = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(grown_matches(rule), SUFFIXES)
                    .withColumn("key", F.xxhash64(F.substring("words", 1, rule.least_shared))).drop("words", "before"), "passages")
    places = shared.select("key", "doc_id", "text_crc", "start", F.posexplode("passages").alias("nth", "passage")).select(
        "key", "passage", "doc_id", "text_crc", (F.col("start") + F.col("nth")).alias("start"))
    # Stored, so that both sides of the join are dealt out for it alone and a passage found everywhere can be split.
    first = stored(places.groupBy("key", "passage").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
                   .where("kept_in < last").drop("last"), "first-passages")
    found = places.join(first, ["key", "passage"]).where("doc_id > kept_in")
    return merged(found, rule.min_words)


def merged(places: DataFrame, min_words: int) -> DataFrame:
    """Join passages of ``min_words`` words that start at consecutive words and are kept in the same document."""
    within = Window.partitionBy("doc_id", "text_crc", "kept_in").orderBy("start")
    runs = places.withColumn("run", F.col("start") - F.dense_rank().over(within))
    return runs.groupBy("doc_id", "text_crc", "kept_in", "run").agg(
        F.min("start").alias("start_word"), (F.max("start") - F.min("start") + min_words).alias("n_words")).select(
        "doc_id", "text_crc", "start_word", "n_words", "kept_in")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut from ``text``, together with the white space behind them; they may overlap."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, spans = [], spans.to_pylist()
        for block in text_blocks(texts):
            starts, _, owned = block.words()
            for i in range(len(block)):
                base, end = block.bounds[i], block.bounds[i + 1]
                places = np.append(starts[owned[i] : owned[i + 1]], end)
                kept, at = [], base
                for span in sorted(spans[len(out)] or [], key=lambda s: s["start_word"]):
                    kept.append(block.data[at : places[span["start_word"]]].tobytes())
                    at = max(at, places[span["start_word"] + span["n_words"]])
                out.append((b"".join(kept) + block.data[at:end].tobytes()).decode())
        return pa.array(out, pa.string())

    spans = passages.groupBy("doc_id", "text_crc").agg(F.collect_list(F.struct("start_word", "n_words")).alias("spans"))
    # The document travels as one value, so none of its columns can clash with those of the join.
    rows = docs.select("doc_id", F.crc32("text").alias("text_crc"), "text", F.struct("*").alias("row"))
    joined = rows.join(spans, ["doc_id", "text_crc"], "left")
    changed = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    return joined.select(*[changed.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
