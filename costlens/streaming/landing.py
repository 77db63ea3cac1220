"""The billing import run continuously over files as they land.

Each micro-batch of landed-file rows goes through the same idempotent
import step as a one-off import (``costlens.plans.ingest.import_batch``).
The stream's checkpoint records which input was processed; the store's
landing log records which landings were handled, so a batch replayed after
a restart skips what it already did and stores no file twice. Copies of a file
may land in any order over several batches: which one counts is read from the
whole log. No watermark is used: a bill for any past month is accepted whenever
it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costlens.plans.ingest import import_batch, import_paths
from costlens.sources.landing import literal_path, stream_landed_names
from costlens.sources.store import landings


def start_landing_import(spark: SparkSession, landed_path: str, schema, store: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start importing landed-file rows (Parquet under ``landed_path``) into ``store``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return import_stream(reader.parquet(landed_path), store, checkpoint, available_now)


def start_folder_import(spark: SparkSession, folder: str, store: str, checkpoint: str, pattern: str = "*",
                        provider_hint: str | None = None, available_now: bool = True,
                        files_per_trigger: int = 1000) -> StreamingQuery:
    """Start importing export files of any size as they land in ``folder`` into ``store``.

    The stream carries only names, at most ``files_per_trigger`` at a time; each batch then reads its own files.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if paths := [literal_path(row.path) for row in batch.collect()]:
            import_paths(batch.sparkSession, paths, store, provider_hint=provider_hint)

    return _started(stream_landed_names(spark, folder, pattern, files_per_trigger), step, checkpoint, available_now)


def import_stream(landed: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the import step on every micro-batch of a stream of landed-file rows."""
    return _started(landed, lambda batch, batch_id: import_batch(batch.sparkSession, batch, store), checkpoint, available_now)


def _started(stream: DataFrame, step, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def landing_results(spark: SparkSession, store: str) -> DataFrame:
    """Status of every landing handled so far: path, checksum, status, row_count, error."""
    return landings(spark, store)
