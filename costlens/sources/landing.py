"""Landed billing exports: fingerprints, deduplication and CSV decoding.

Files arrive as rows of ``(path, file_name, landed_at, provider_hint,
content)``. Everything here is a DataFrame transformation over those rows:
the checksum is Spark's ``sha2``, decoding is ``decode`` with a per-file
encoding chosen by ``is_valid_utf8``, and records and cells come from
``split``/``posexplode`` and a regular expression. No file passes through the
driver, and one file's records are spread over tasks once exploded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

# One CSV field after a separating comma: a quoted field with doubled quotes
# inside (running to the end of the record when its closing quote is
# missing), or anything up to the next comma. Each line is given a leading
# comma so every field match consumes its separator. The loops never step back,
# so a cell may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|$)|[^,]*)'


def file_fingerprints(landed: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) and byte size of every landed file's content; names play no part."""
    return landed.select(
        "path", "file_name", F.sha2(F.col("content"), 256).alias("checksum"),
        F.length("content").cast("long").alias("byte_size"))


def new_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per distinct content not yet in the manifest, named after its earliest landing."""
    prints = landed.select("path", "file_name", "landed_at", F.sha2(F.col("content"), 256).alias("checksum"))
    fresh = prints.join(manifest.select("checksum").distinct(), "checksum", "left_anti")
    first = F.struct(F.col("landed_at"), F.col("path"))
    return fresh.groupBy("checksum").agg(
        F.min_by("path", first).alias("path"), F.min_by("file_name", first).alias("file_name"),
        F.count(F.lit(1)).alias("copies"))


def decoded_text(content: Column) -> tuple[Column, Column]:
    """(text, encoding): UTF-8 when the bytes are valid UTF-8, else Latin-1; a leading BOM dropped."""
    utf8 = F.is_valid_utf8(content.cast("string"))
    encoding = F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("Latin-1"))
    text = F.when(utf8, F.decode(content, "UTF-8")).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^\\x{FEFF}", ""), encoding


def split_cells(line: Column) -> Column:
    """CSV cells of one record: comma-separated, quoted fields unquoted and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(cell: Column) -> Column:
        # A closed quoted field holds an even number of quote characters.
        quotes = F.length(cell) - F.length(F.replace(cell, F.lit('"'), F.lit("")))
        closed = (quotes % 2 == 0) & (F.length(cell) >= 2)
        body = F.when(closed, cell.substr(F.lit(2), F.length(cell) - 2)).otherwise(cell.substr(F.lit(2), F.length(cell)))
        return F.when(cell.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(cell)

    return F.transform(raw, unquote)


def read_billing_csv(landed: DataFrame) -> DataFrame:
    """Every landed file as CSV records of text cells: record 0 is the header.

    Records end at LF (a CR before it is dropped); a final empty record is
    ignored, so empty content gives no row. Cells are not trimmed.
    """
    text, encoding = decoded_text(F.col("content"))
    decoded = landed.select("path", encoding.alias("encoding"), F.split(text, "\n", -1).alias("lines"))
    n = F.size("lines")
    kept = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.greatest(n - 1, F.lit(0)))).otherwise(
        F.col("lines"))
    exploded = decoded.select("path", "encoding", F.posexplode(kept).alias("record_no", "line"))
    # A file is a single input row, so its lines are born in one task; spreading
    # them by (path, record_no) lets every task parse cells, however large one file is.
    spread = exploded.repartition(_partitions(landed), "path", "record_no")
    return spread.select(
        "path", F.col("record_no").cast("long").alias("record_no"), "encoding",
        split_cells(F.regexp_replace(F.col("line"), "\r$", "")).alias("cells"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


# The most bytes that one row can hold.
MAX_ROW_BYTES = 2**31 - 1


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark's readers take for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _as_landed(files: DataFrame, provider_hint: str | None) -> DataFrame:
    return files.select(
        F.col("path"), F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"), F.lit(provider_hint).cast("string").alias("provider_hint"),
        F.col("length").alias("filesize"), F.col("_metadata.file_path").alias("uri"), F.col("content"))


def read_landing_folder(spark, folder: str | Sequence[str], pattern: str = "*", provider_hint: str | None = None) -> DataFrame:
    """Files in a folder (searched recursively), or of the given paths, as landed-file rows.

    Uses Spark's ``binaryFile`` source: one row per file with its path, name,
    modification time as landing time, size and raw bytes. Files above
    ``MAX_ROW_BYTES`` can be listed, but asking for their ``content`` fails;
    ``costlens.plans.ingest.import_folder`` reads those line by line.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return _as_landed(files, provider_hint)


def stream_landed_names(spark, folder: str, pattern: str = "*", files_per_trigger: int = 1000) -> DataFrame:
    """The paths of files in a folder, as a stream of files as they land."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", int(files_per_trigger)))
    return reader.load(folder).select("path")
