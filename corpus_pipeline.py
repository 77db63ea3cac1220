"""From raw documents to packed training sequences, in stages that each store their result.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir),
where ``docs`` is what the stage before has kept, and all but the last return
documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlens.llm import jobs, lines, packing, passages, simhash, toxicity
from costlens.llm.storage import stored
from costlens.session import read_table


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and ``n_chars`` counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier finds toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return model.score(docs).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut three-line windows that an earlier place has."""
    return _documents(lines.without_repeated_lines(docs), docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.first_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _documents(passages.without_passages(docs, passages.repeated_passages(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all that is left in training sequences."""
    return packing.packed_sequences(docs, jobs.tokenizer_path("byte_bpe_50k.tiktoken"), special_ids=jobs.SPECIAL_IDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_first_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
