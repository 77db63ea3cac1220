"""Removal of repeated lines, found as overlapping windows of three lines that hold a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_crc, line, last_line, h1, h2): two hashes of every three lines in a row that hold a word.

    Blank lines between them are passed over, so a heading between two blank
    lines is no window of its own. ``line`` and ``last_line`` count all lines.
    ``text_crc`` tells apart texts that share a doc_id. The hashes start from
    different values, so together they act as one of 128 bits.
    """
    numbered = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("at"), x.alias("text")))
    filled = docs.select("doc_id", F.crc32("text").alias("text_crc"), F.filter(
        numbered, lambda x: x["text"].rlike(r"[^\x20\x09-\x0D]")).alias("a"))
    rows = filled.select("doc_id", "text_crc", F.explode(F.arrays_zip(
        "a", F.slice("a", 2, F.greatest(F.size("a") - 1, F.lit(0))).alias("b"),
        F.slice("a", 3, F.greatest(F.size("a") - 2, F.lit(0))).alias("c"))).alias("w"))
    texts = ("w.a.text", "w.b.text", "w.c.text")
    return rows.where("w.c IS NOT NULL").select(
        "doc_id", "text_crc", F.col("w.a.at").alias("line"), F.col("w.c.at").alias("last_line"),
        F.xxhash64(F.lit(1), *texts).alias("h1"), F.xxhash64(F.lit(2), *texts).alias("h2"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_crc, lines): zero-based numbers of the lines that a later occurrence of a window covers.

    Occurrences are ordered by doc_id and line. The first one of every window
    is counted out; the rest cover their three lines and the blank ones between.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_crc", "line")
    # Minima and counts are combined before the shuffle, so a passage found everywhere is no single task's work.
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("h1", "h2", "first"))
    later = windows.join(first, ["h1", "h2"]).where(place > F.col("first"))
    return (later.groupBy("doc_id", "text_crc").agg(F.collect_set(F.struct("line", "last_line")).alias("places"))
            .select("doc_id", "text_crc", F.array_distinct(F.flatten(F.transform(
                "places", lambda w: F.sequence(w["line"], w["last_line"])))).alias("lines")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the columns ``n_lines`` and ``n_removed``.

    Every line keeps its first occurrence. Texts of fewer than three lines that
    hold a word have no window and stay as they are, as do null texts and rows
    without a doc_id. Rows that repeat a doc_id and its text count as one document and
    all get the same text. Columns named ``n_lines`` or ``n_removed`` are
    replaced; others pass through.
    """
    repeated = repeated_lines(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"))
    # The document travels as one value, so none of its columns can clash with those of the join.
    rows = docs.select("doc_id", F.crc32("text").alias("text_crc"), "text", F.struct("*").alias("row"))
    joined = rows.join(repeated.withColumnRenamed("lines", "repeated"), ["doc_id", "text_crc"], "left")
    lines = F.split("text", "\n", -1)
    # Marks for the lines to cut are looked up by place, so a text of very many lines takes no longer for each.
    marks = F.map_from_arrays("repeated", F.transform("repeated", lambda _: F.lit(True)))
    kept = F.filter(F.transform(lines, lambda x, i: F.when(F.element_at(marks, i).isNull(), x)), lambda x: x.isNotNull())
    changed = {"text": F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
               "n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": F.coalesce(F.size("repeated"), F.lit(0))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns],
                         *[value.alias(c) for c, value in changed.items() if c not in docs.columns])
