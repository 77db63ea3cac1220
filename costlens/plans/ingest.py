"""Importing landed billing exports into the cost store.

One import step handles any batch of landed files, so the same code serves
a one-off import of a whole folder and each micro-batch of the landing
stream:

1. fingerprint every file (SHA-256 and size);
2. pick the candidates: files whose bytes were not imported before the store
   existed, and that landed before every other copy seen so far;
3. decode and normalize the candidates by layout (OCI, AWS, long, wide);
4. write their cost rows, replacing only their own partitions;
5. register the imported files in the manifest, then log every landing.

A step that stops anywhere can simply run again: partitions are rewritten,
manifest rows and log rows are appended only when missing. Copies may come in
any order: one that landed earlier than the copy imported before is imported
itself, and readers count only the first landing of the whole log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import MONEY, month_label, service_category
from costlens.labels import DEFAULT_CURRENCY
from costlens.operators.positions import with_position
from costlens.session import checkpointed
from costlens.sources import store as st
from costlens.sources.landing import MAX_ROW_BYTES, read_billing_csv, read_landing_folder
from costlens.sources.large_files import csv_records, file_checksums, numbered_lines
from costlens.sources.layouts import DETAILS, data_records, file_layouts, normalize_auto

FACTS = ("path", "file_name", "landed_at", "provider_hint")

# The provider recorded for an import when the file names none.
DEFAULT_MANIFEST_PROVIDER = "AWS"


def _failure_reason(size: Column, n_records: Column, layout: Column) -> Column:
    return (F.when(size == 0, F.lit("empty file"))
            .when(F.coalesce(n_records, F.lit(0)) == 0, F.lit("no data records after the header"))
            .when(layout.isNull(), F.lit("unrecognized layout: no date, service or amount columns found"))
            .otherwise(F.lit("no cost rows: every record was undated, empty or not positive")))


def import_batch(spark: SparkSession, landed: DataFrame, store: str) -> None:
    """Import one batch of landed files into ``store`` (see the module docstring)."""
    prints = landed.select(*FACTS, F.sha2(F.col("content"), 256).alias("checksum"),
                           F.length("content").cast("long").alias("filesize"))
    _import_files(spark, prints, lambda chosen: read_billing_csv(landed.join(chosen, "path", "left_semi")), store)


def import_paths(spark: SparkSession, folder, store: str, pattern: str = "*", provider_hint: str | None = None,
                 max_row_bytes: int = MAX_ROW_BYTES) -> None:
    """Import the files of a folder, or of a list of paths, whatever their size.

    Files up to ``max_row_bytes`` are read as one row each, larger ones line by line.
    """
    files = read_landing_folder(spark, folder, pattern, provider_hint)
    # The filter reaches the source, which then doesn't open larger files.
    small = files.where(F.col("filesize") <= max_row_bytes)
    # Only names of files above the limit come to the driver, which has to plan their blocks anyway.
    large = [row.path for row in files.where(F.col("filesize") > max_row_bytes).select("path").collect()]
    if not large:
        return import_batch(spark, small, store)
    facts = files.where(F.col("filesize") > max_row_bytes).select(*FACTS, "filesize", "uri")
    lines = numbered_lines(spark, large)
    prints = small.select(*FACTS, F.sha2(F.col("content"), 256).alias("checksum"), "filesize").unionByName(
        facts.join(file_checksums(lines), "uri").drop("uri"))

    def records(chosen: DataFrame) -> DataFrame:
        by_line = csv_records(lines).join(facts.select("uri", "path"), "uri").drop("uri")
        return read_billing_csv(small.join(chosen, "path", "left_semi")).unionByName(by_line.join(chosen, "path", "left_semi"))

    _import_files(spark, prints, records, store)


def _import_files(spark: SparkSession, prints: DataFrame, read_records: Callable[[DataFrame], DataFrame], store: str) -> None:
    """Import files known by ``prints`` (FACTS, checksum and filesize); ``read_records`` parses those of given paths."""
    log = st.read_or_empty(spark, st.log_path(store), st.LOG_SCHEMA)
    # Frozen in the shared checkpoint folder: the log it is computed from is
    # appended to at the end, and a recomputation must not see that.
    prints = checkpointed(prints.join(log.select("path"), "path", "left_anti"))
    seed = st.read_seed(spark, store).select("checksum")
    landings = prints.select("checksum", "landed_at", "path")
    earlier = log.join(landings, "checksum", "left_semi").select(landings.columns)
    firsts = landings.union(earlier).groupBy("checksum").agg(F.min_by("path", F.struct("landed_at", "path")).alias("path"))
    candidates = checkpointed(prints.join(firsts, ["checksum", "path"], "left_semi").join(seed, "checksum", "left_anti").withColumn(
        "file_id", st.file_id(F.col("path"), F.col("checksum"))))

    # Every layout reads the parsed records and the facts of each file.
    records = checkpointed(read_records(candidates.select("path")))
    layouts = checkpointed(file_layouts(candidates, records))
    costs = normalize_auto(candidates, records, layouts, DETAILS).join(candidates.select("path", "file_id", "file_name"), "path").select(
        F.col("record_no").alias("line_id"), F.col("file_name").alias("source_file"), "usage_date",
        month_label(F.col("usage_date")).alias("month"), F.col("provider").alias("cloud_provider"),
        F.coalesce("account_scope", "file_name").alias("account_scope"), "account_name",
        "service_name", service_category(F.col("service_name")).alias("service_category"),
        F.col("cost_amount").cast(MONEY).alias("cost_amount"), F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "region", "tags", "quantity", F.lit(None).alias("moved_import"), "file_id")
    # The batch's cost rows are frozen once: the store is written from them and
    # the row counts come from them, so the store itself is never re-read.
    costs = checkpointed(costs)
    st.write_costs(costs, store)

    stored = costs.groupBy("file_id").agg(F.count("*").alias("row_count"))
    n_records = data_records(records).groupBy("path").agg(F.count("*").alias("n_records"))
    reason = _failure_reason(F.col("filesize"), F.col("n_records"), F.col("layout"))
    outcome = checkpointed(
        candidates.join(stored, "file_id", "left").join(layouts.select("path", "layout"), "path", "left").join(n_records, "path", "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0).cast("long")))
        .withColumn("error", F.when(F.col("row_count") == 0, reason)))

    hint = F.upper(F.trim(F.col("provider_hint")))
    provider = F.when(hint != "", hint).otherwise(F.lit(DEFAULT_MANIFEST_PROVIDER))
    numbered = with_position(outcome.where("row_count > 0").withColumn("cloud_provider", provider),
                             [F.col("landed_at").asc(), F.col("path").asc()])
    st.register_imports(spark, numbered.select(
        (st.last_import_id(spark, store) + F.col("position")).alias("import_id"), F.col("file_name").alias("filename"),
        "filesize", "checksum", F.current_timestamp().alias("imported_at"), "cloud_provider", "path", "file_id"), store)

    handled = prints.select("path", "checksum", "landed_at").join(outcome.select("path", "row_count", "error"), "path", "left")
    handled.select(*st.LOG_SCHEMA.names).write.mode("append").parquet(st.log_path(store))


def import_files(spark: SparkSession, landed: DataFrame, store: str) -> DataFrame:
    """Import every landed file not imported yet; one status row per landed file.

    Columns: path, checksum, status ('imported', 'duplicate', 'known',
    'failed'), row_count and error. Running it again imports nothing twice.
    """
    import_batch(spark, landed, store)
    return st.landings(spark, store).join(landed.select("path"), "path", "left_semi")


def import_folder(spark: SparkSession, folder: str, store: str, pattern: str = "*", provider_hint: str | None = None,
                  max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """Import every file of a folder, of any size; returns the status of every landing the store has handled."""
    import_paths(spark, folder, store, pattern, provider_hint, max_row_bytes)
    return st.landings(spark, store)
