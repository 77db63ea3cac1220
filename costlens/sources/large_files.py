"""Billing exports too large to be one row, read line by line.

Spark holds a file's bytes in one row only up to 2 GiB. Larger files are read
by the text source, which splits them into blocks that any task can read. Where
a block's lines stand in the file follows from the number of lines in the
blocks before it, so no line has to be sorted or moved to learn its record number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.sources.landing import literal_path, split_cells


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(uri, record_no, line, utf8, shortfall): every line of the files, as bytes without the line feed.

    ``record_no`` counts from 0. ``utf8`` tells whether the whole file is valid
    UTF-8. ``shortfall`` is the file's size less the bytes of its lines with a
    line feed each: a byte-order mark makes it 3 more, a missing last line feed 1 less.
    """
    lines = spark.read.option("lineSep", "\n").text([literal_path(p) for p in paths]).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("at"),
        F.col("value").cast("binary").alias("line"))
    # One row for each block (128 MB by default). Both reads plan the same blocks in the
    # same tasks, and the lines of a block are numbered without a gap.
    blocks = lines.groupBy("uri", "block", "size").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.sum(F.length("line") + 1).alias("n_bytes"),
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"))
    file = Window.partitionBy("uri")
    before = F.sum("n").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("uri", "block", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.min("utf8").over(file).alias("utf8"), (F.col("size") - F.sum("n_bytes").over(file)).alias("shortfall"))
    return lines.join(blocks, ["uri", "block"]).select(
        "uri", (F.col("at") + F.col("shift")).alias("record_no"), "line", "utf8", "shortfall")


def file_checksums(lines: DataFrame) -> DataFrame:
    """(uri, checksum): the lower-case hex SHA-256 of each file's bytes, from ``numbered_lines``.

    SHA-256 has no parallel form, so each file's lines pass through one task in
    order, which holds one batch of them at a time. Different files go to different tasks.
    """
    schema = pa.schema([("uri", pa.string()), ("checksum", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, digest, end = None, None, b""
        for batch in batches:
            done = []
            for key, line, shortfall in zip(*(batch.column(c).to_pylist() for c in ("uri", "line", "shortfall"))):
                if key == uri:
                    digest.update(b"\n")
                else:
                    if uri is not None:
                        digest.update(end)
                        done.append((uri, digest.hexdigest()))
                    uri, digest = key, hashlib.sha256(b"\xef\xbb\xbf" if shortfall >= 2 else b"")
                    end = b"\n" if shortfall in (0, 3) else b""
                digest.update(line)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*done)] if done else
                                             [pa.array([], pa.string())] * 2, schema=schema)
        if uri is not None:
            digest.update(end)
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([digest.hexdigest()])], schema=schema)

    ordered = lines.select("uri", "record_no", "line", "shortfall").repartition("uri").sortWithinPartitions("uri", "record_no")
    return ordered.mapInArrow(digests, "uri string, checksum string")


def csv_records(lines: DataFrame) -> DataFrame:
    """(uri, record_no, encoding, cells): the lines as CSV records, read as ``read_billing_csv`` reads smaller files."""
    text = F.when(F.col("utf8"), F.decode("line", "UTF-8")).otherwise(F.decode("line", "ISO-8859-1"))
    return lines.select("uri", "record_no", F.when(F.col("utf8"), "UTF-8").otherwise("Latin-1").alias("encoding"),
                        split_cells(F.regexp_replace(text, "\r$", "")).alias("cells"))
