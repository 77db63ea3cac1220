"""Ready-made jobs over a folder of corpus tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlens.llm import lines, packing, passages, pieces, quality, simhash, topk, toxicity
from costlens.session import read_table


SPECIAL_IDS = {"<|endoftext|>": 50256}  # of the byte-level vocabulary


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text read back from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model_file = tokenizer_path("piece_bpe_32k.model")
    return pieces.with_decoded_text(pieces.with_piece_ids(docs, model_file), model_file).select("doc_id", "piece_ids", "decoded")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to keep, with the statistics that decide it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judged(docs, quality.fit_rules(docs, read_table(spark, tables_dir, "labels")))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of at most 2,048."""
    return packing.packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), special_ids=SPECIAL_IDS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from four fifths of the labels; the rest can measure the scores."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product to every fiftieth one."""
    return topk.nearest(read_table(spark, tables_dir, "embeddings"), every=50, k=5)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, and which document keeps them."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start_word", "n_words", "kept_in")


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier window of three has."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
