"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over the vocabulary runs once over a text. At every
position it lists the pieces that end there, by its output links, and the best
way to reach the position is kept, as in the Viterbi algorithm. What is best
depends on the kind of model: for a unigram model the highest sum of scores,
for a BPE model the only way whose neighbouring pieces BPE would leave apart.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from costlens.llm.textblock import TextBlock, byte_table, range_places, text_blocks

SPACE_MARK = "▁"
NO_START_AFTER = byte_table((0x20, 0x81))
UNKNOWN_PENALTY = 10.0  # below the lowest score, as SentencePiece has it


class PieceModel:
    """The pieces of a ``.model`` file and how to cut a text into them."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        reader, spec = SentencePieceProcessor(model_proto=model), sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.unknown = reader.unk_id()
        self.pieces = [reader.id_to_piece(i) for i in range(reader.vocab_size())]
        self.scores = [reader.get_score(i) for i in range(reader.vocab_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if reader.is_byte(i)}
        special = {i for i in range(len(self.pieces)) if
                   reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.ids):
            raise ValueError("a piece of this model reaches over a space, so words can't be encoded apart")
        self.lowest = min((self.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.letters = frozenset(p for p in self.ids if len(p) == 1)
        self.apart: dict[int, bool] = {}
        self.plain = [b"" if reader.is_control(i) else " ⁇ ".encode() if i == self.unknown else
                      bytes([int(p[3:5], 16)]) if reader.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                      for i, p in enumerate(self.pieces)]

    def merged(self, text: str) -> list[str]:
        """What BPE makes of a short text: the best-scored pair is merged first, the leftmost among equals."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE yields these two pieces for their joined text; ``left`` may be -1 for nothing."""
        parts = [self.pieces[i] for i in (left, right) if i >= 0]
        return self.merged("".join(parts)) == parts

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, in which spaces are marked."""
        if not self.merges:
            return self.best_sum(text)
        if self.letters.issuperset(text):
            return self.only_merges(text)
        ids = []
        for known, run in groupby(text, self.letters.__contains__):
            ids += self.only_merges("".join(run)) if known else self.fallback("".join(run))
        return ids

    def fallback(self, text: str) -> list[int]:
        """Ids for characters that have no piece."""
        return [self.bytes[b] for b in text.encode()] if self.bytes else [self.unknown]

    def only_merges(self, text: str) -> list[int]:
        """The ids that BPE gives: each piece must stay apart from the one before it, which only one way does."""
        came, size, apart = [-1] + [-2] * len(text), [0] * (len(text) + 1), self.apart  # -2: not reached
        for last, (i, length) in self.automaton.iter(text):
            before = came[last + 1 - length]
            if before == -2 or came[last + 1] != -2:
                continue
            fits = apart.get(key := (before + 1 << 24) + i)
            if fits is None:
                if len(apart) >= 500_000:
                    apart.clear()
                fits = apart[key] = self.stay_apart(before, i)
            if fits:
                came[last + 1], size[last + 1] = i, length
        ids, end = [], len(text)
        while end:
            ids.append(came[end])
            end -= size[end]
        return ids[::-1]

    def best_sum(self, text: str) -> list[int]:
        """The ids with the highest sum of scores; among equals, the longer last piece wins."""
        best, came, at = [0.0] + [-np.inf] * len(text), [(-1, 0)] * (len(text) + 1), 0

        def skip_to(end: int) -> None:
            # Where no piece begins with the next character alone, it may stand for itself at a penalty.
            nonlocal at
            while at < end:
                if text[at] not in self.letters and best[at] + self.lowest > best[at + 1]:
                    best[at + 1], came[at + 1] = best[at] + self.lowest, (-1, 1)
                at += 1

        for last, (i, length) in self.automaton.iter(text):
            skip_to(last)
            if best[last + 1 - length] + self.scores[i] > best[last + 1]:
                best[last + 1], came[last + 1] = best[last + 1 - length] + self.scores[i], (i, length)
        skip_to(len(text))
        ids, end = [], len(text)
        while end:
            i, length = came[end]
            ids += [i] if i >= 0 else self.fallback(text[end - 1])[::-1]
            end -= length
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(map(self.plain.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


def block_encoder(model: PieceModel, keep: int = 300_000):
    """A function from a block of texts to all their ids and each text's ``bounds`` in them; each word is encoded once."""
    known: dict[bytes, bytes] = {}

    def word_ids(word: bytes) -> bytes:
        ids = known.get(word)
        if ids is None:
            ids = array("i", model.encode(word.decode().replace(" ", SPACE_MARK))).tobytes()
            if len(word) <= 64:
                if len(known) >= keep:
                    known.clear()
                known[word] = ids
        return ids

    def encode(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = block.data, block.bounds
        spaces = np.flatnonzero(data == 0x20)
        # A run of spaces stays whole; 0x81 may end a mark that stands in the text itself.
        begins, opening = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
        begins[spaces[~NO_START_AFTER[data[spaces - 1]]]] = True
        begins[bounds[:-1]] = opening[bounds[:-1]] = True
        starts = np.flatnonzero(begins[:-1])
        ends, opens = np.append(starts[1:], len(data)), opening[starts]
        keys = block.hashes(starts, ends) ^ opens.astype(np.uint64)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids = [word_ids(b" " * alone + raw[a:b]) for a, b, alone in zip(starts[first].tolist(), ends[first].tolist(), opens[first].tolist())]
        size = np.array(list(map(len, ids)), dtype=np.int64) // 4
        at = np.cumsum(size) - size
        sums = np.concatenate(([0], np.cumsum(size[which])))
        every = np.frombuffer(b"".join(ids), dtype=np.int32)
        return every[range_places(at[which], size[which])], sums[np.searchsorted(starts, bounds)]

    return encode


def with_piece_ids(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the array column ``ids``; a null or empty text has none. A column of that name is replaced."""
    with open(model_file, "rb") as file:
        model_bytes = file.read()

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = block_encoder(PieceModel(model_bytes))
        for texts in batches:
            parts = [encode(block) for block in text_blocks(texts, 1 << 22)]
            lengths = np.concatenate([np.diff(bounds) for _, bounds in parts]) if parts else np.zeros(0, dtype=np.int64)
            values = np.concatenate([values for values, _ in parts]) if parts else np.zeros(0, dtype=np.int32)
            yield pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), pa.array(values))

    return docs.withColumn(ids, encoded(F.col(text)))


def with_decoded_text(rows: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the string column ``text`` read from ``ids``; null ids give an empty text."""
    with open(model_file, "rb") as file:
        model_bytes = file.read()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        for lists in batches:
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
            yield pa.array([model.decode(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    return rows.withColumn(text, decoded(F.col(ids)))
