"""Quality filtering by fixed limits and a learned decision list.

The list is made by sequential covering, as in RIPPER (Cohen, 1995): a rule
grows condition by condition until it meets low-quality texts only, is pruned
on texts set aside, and what it covers is taken out before the next rule grows.
Rules are plain thresholds on text statistics and run as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from costlens.llm.textblock import TextBlock, byte_table, mixed, range_counts, text_blocks, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits",
          "n_marks", "n_different_words")
SYMBOLS = byte_table(tuple(b"#*$%&|<>"))
CAPITALS, DIGITS, MARKS = byte_table(range(0x41, 0x5B)), byte_table(range(0x30, 0x3A)), byte_table(tuple(b".,;:!?"))
LATER_BYTES = byte_table(range(0x80, 0xC0))  # of a character in UTF-8
REPEAT_WINDOW = 5


def block_statistics(block: TextBlock) -> np.ndarray:
    """The numbers named in COUNTS for each text, a row for each name."""
    data, texts = block.data, np.arange(len(block), dtype=np.uint64)
    starts, ends, owned = block.words()
    words = block.hashes(starts, ends)
    inside = ~byte_table((0x20, *range(0x09, 0x0E)))[data]
    salt = mixed(texts + np.uint64(1))  # keeps equal words of different texts apart

    line_starts, line_ends, lines_owned = block.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(len(block)), np.diff(lines_owned))[filled]
    lines = block.hashes(line_starts[filled], line_ends[filled]) ^ salt[line_text]
    _, first = np.unique(lines, return_index=True)
    lines_per_text = np.bincount(line_text, minlength=len(block))
    different_lines = np.bincount(line_text[first], minlength=len(block))

    word_text = np.repeat(np.arange(len(block)), np.diff(owned))
    _, first = np.unique(words ^ salt[word_text], return_index=True)
    different_words = np.bincount(word_text[first], minlength=len(block))

    windows = window_hashes(words, REPEAT_WINDOW)
    whole = np.flatnonzero(np.arange(len(windows)) + REPEAT_WINDOW <= owned[1:][word_text[: len(windows)]])
    keys = windows[whole] ^ salt[word_text[whole]]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(words), dtype=bool)
    found[whole[order[1:][same]]] = found[whole[order[:-1][same]]] = True
    repeated = np.flatnonzero(found)
    change = np.zeros(len(words) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(change)[: len(words)] > 0

    return np.stack([np.diff(owned), block.counts(inside & ~LATER_BYTES[data]), block.counts(SYMBOLS[data]),
                     lines_per_text - different_lines, range_counts(covered, owned), lines_per_text,
                     block.counts(CAPITALS[data]), block.counts(DIGITS[data]), block.counts(MARKS[data]), different_words])


def text_statistics(text: str = "text") -> Column:
    """Counts of a whole text's words, lines and characters, as a struct; all 0 for a null or empty text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word windows found twice or more.
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        parts = [block_statistics(block) for block in text_blocks(texts)]
        counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0))
        return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in counts], names=list(COUNTS))

    return counted(F.col(text))


def ratios() -> dict[str, Column]:
    """What rules may test: statistics that don't depend on a text's length, and the length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars, lines = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    return {"words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words, "repeated_lines": F.col("n_dup_lines") / lines,
            "repeated_words": F.col("n_repeat_words") / words, "capitals": F.col("n_capitals") / chars,
            "digits": F.col("n_digits") / chars, "marks_per_word": F.col("n_marks") / words,
            "different_words": F.col("n_different_words") / words, "words_per_line": F.col("n_words") / lines}


@dataclass(frozen=True)
class Condition:
    """A threshold on one ratio: at least ``limit`` if ``above``, else at most."""

    name: str
    above: bool
    limit: float

    def met(self, values: np.ndarray) -> np.ndarray:
        return values >= self.limit if self.above else values <= self.limit

    def column(self) -> Column:
        value = ratios()[self.name]
        return value >= self.limit if self.above else value <= self.limit


def grown_rule(table: dict[str, np.ndarray], low: np.ndarray, cuts: int = 40, longest: int = 4) -> list[Condition]:
    """Add the condition with the largest information gain until only low-quality rows are left or none helps."""
    rule, left = [], np.ones(len(low), dtype=bool)
    while len(rule) < longest and not low[left].all():
        base, best = np.log2(low[left].mean()), (0.0, None, None)
        for name, values in table.items():
            for limit in np.unique(np.quantile(values[left], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    condition = Condition(name, above, float(limit))
                    met = left & condition.met(values)
                    hits = int(low[met].sum())
                    if hits and met.sum() < left.sum():
                        gain = hits * (np.log2(hits / met.sum()) - base)
                        if gain > best[0]:
                            best = (gain, condition, met)
        if best[1] is None:
            break
        rule.append(best[1])
        left = best[2]
    return rule


def learned_rules(table: dict[str, np.ndarray], low: np.ndarray, aside: np.ndarray, sure: float = 0.8, most: int = 12) -> list[list[Condition]]:
    """Conjunctions that pick out rows marked ``low``, in the order they were learned.

    A rule is pruned on the rows ``aside`` and kept only if at least ``sure`` of
    those that it meets there are low; the first that isn't ends the list.
    """
    def met(rule, rows):
        return np.logical_and.reduce([rows, *(c.met(table[c.name]) for c in rule)])

    rules, left = [], np.ones(len(low), dtype=bool)
    while len(rules) < most and (left & low & ~aside).sum() >= 5:
        growing = left & ~aside
        rule = grown_rule({k: v[growing] for k, v in table.items()}, low[growing])

        def worth(length: int) -> float:
            rows = met(rule[:length], left & aside)
            hits = low[rows].sum()
            return (2 * hits - rows.sum()) / max(rows.sum(), 1) + 1e-3 * hits / max(low.sum(), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule
        found = met(rule, left & aside)
        if not rule or not found.any() or low[found].mean() < sure:
            break
        rules.append(rule)
        left &= ~met(rule, left)
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """The decision list over the statistics: the number of the first rule met, or null for texts of good quality."""
    listed = None
    for number, rule in enumerate(rules, 1):
        every = rule[0].column()
        for condition in rule[1:]:
            every = every & condition.column()
        listed = F.when(every, F.lit(number)) if listed is None else listed.when(every, F.lit(number))
    return F.lit(None).cast("int") if listed is None else listed


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[list[Condition]]:
    """Learn from ``labels`` (doc_id and quality, 0 for low) which texts to reject beyond the fixed limits.

    At most ``max_labelled`` labelled texts are used, picked by a hash of the
    doc_id. A third of them prunes. No or only one label gives no rules.
    """
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The sample's size is bound by max_labelled, so it may go to every executor and its statistics to the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "quality", text_statistics("text").alias("s")).select("doc_id", "quality", "s.*")
    seen = rows.where(~base_failed()).select(
        "quality", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("aside"),
        *[column.alias(name) for name, column in ratios().items()]).toPandas()
    if seen["quality"].nunique() < 2:
        return []
    return learned_rules({name: seen[name].to_numpy() for name in ratios()}, seen["quality"].to_numpy() == 0, seen["aside"].to_numpy())


def judged(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """doc_id and statistics of each of ``docs`` with ``base_failed``, the ``rule`` that rejects it, and ``kept``.

    Every row is judged, repeated ones and those without a doc_id too; null and
    empty texts have no words and fail the fixed limits.
    """
    rows = docs.select("doc_id", text_statistics("text").alias("s")).select("doc_id", "s.*")
    rows = rows.withColumn("base_failed", base_failed()).withColumn("rule", decision(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
