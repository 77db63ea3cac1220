"""Formatting of conversations for training, with the parts that count for the loss marked.

A template says how a turn is written and which roles are learned from. Control
strings that occur inside a text are broken by a backslash, so they can't be
taken for the template's own, and reading the output back gives the very text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``start``, the role, ``middle``, the text, ``end``.

    ``learned`` names the roles whose texts count for the loss. ``follows``
    gives the roles that may come after each state; "" is the beginning.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, str], ...] = (
        ("", "system"), ("", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))

    def __post_init__(self):
        controls = self.controls
        # So no control string can begin inside another, or where a text ends.
        if len({c[:1] for c in controls}) != 1 or any(controls[0][0] in c[1:] or "\\" in c or len(c) < 2 for c in controls):
            raise ValueError("control strings must share a first character that they hold nowhere else, and no backslash")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.start, self.middle, self.end

    def escaped(self, text: Column) -> Column:
        """``text`` with backslashes doubled and one put behind the first character of each control string."""
        rests = "|".join(re.escape(c[1:]) for c in self.controls)
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(doubled, f"{re.escape(self.start[0])}(?={rests})", self.start[0].replace("$", r"\$") + r"\\")

    @staticmethod
    def unescaped(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, segments, formatted, valid): each conversation as written by ``template``.

    ``segments`` are (text, loss) in order; ``formatted`` is all their text. A
    finite-state machine over the roles tells whether the order of turns is
    ``valid``; others are formatted too. Rows come in the order of ``turn``,
    those without one first, then by role and text; repeated rows are repeated
    turns. A null text or role is empty, and rows without a conv_id make up one
    conversation. A conversation is one row, so it has to fit into memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def written(turn: Column) -> Column:
        learned = turn["role"].isin(*template.learned)
        parts = ((F.concat(F.lit(template.start), template.escaped(turn["role"]), F.lit(template.middle)), F.lit(False)),
                 (template.escaped(turn["text"]), learned), (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    steps = F.array(*[F.struct(F.lit(a).alias("after"), F.lit(b).alias("role")) for a, b in template.follows])
    last = F.aggregate("turns", F.lit(""), lambda state, turn: F.when(
        F.array_contains(steps, F.struct(state.alias("after"), turn["role"].alias("role"))), turn["role"]))
    chats = chats.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"), last.isNotNull().alias("valid"))
    return chats.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid")


def read_back(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``chats`` with ``turns`` (role and text) read from ``formatted``, and ``learned``: the texts under the loss, put together."""
    start, middle, end = map(re.escape, template.controls)
    pattern = f"(?s){start}(.*?){middle}(.*?){end}"
    parts = [F.regexp_extract_all("formatted", F.lit(pattern), F.lit(group)) for group in (1, 2)]
    return chats.withColumn("turns", F.zip_with(*parts, lambda role, text: F.struct(
        template.unescaped(role).alias("role"), template.unescaped(text).alias("text")))).withColumn(
        "learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), ""))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation that proves what was written: counts and SHA-256 digests of the turns and the learned text."""
    chats = read_back(formatted_chats(turns, template), template)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
