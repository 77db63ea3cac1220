"""Monthly cost totals kept current as billing lines arrive.

A Structured Streaming aggregation over canonical rows. There is no
watermark on purpose: a correction for any past month must still update
that month, so month state is never dropped (it is one small row per
calendar month). Each trigger writes the complete, current table of
monthly totals; the checkpoint keeps source progress and aggregation state,
so a restart resumes without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.functions import money
from costlens.operators.canonical import normalize_cost_lines


def monthly_totals_updates(lines: DataFrame) -> DataFrame:
    """Running exact totals per month label of a stream (or table) of raw billing lines."""
    costs = normalize_cost_lines(lines)
    return costs.groupBy("month").agg(F.sum("cost_amount").alias("cost"))


def start_monthly_totals(spark: SparkSession, lines_path: str, schema, result_path: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream: billing-line Parquet files under ``lines_path`` -> monthly totals at ``result_path``.

    Every trigger adds the whole (small) result as one file in a folder of its
    own, so readers always find a complete table. Folders of earlier triggers
    are left for readers that are still at them. A new ``checkpoint`` needs a
    new ``result_path``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    lines = reader.parquet(lines_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).coalesce(1).write.mode("append").partitionBy("batch").parquet(result_path)

    writer = (monthly_totals_updates(lines).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest published monthly totals, rounded half up to cents."""
    published = spark.read.parquet(result_path)
    newest = published.where(F.col("batch") == published.select(F.max("batch")).scalar())
    # A trigger repeated after a stop publishes the same rows again.
    return newest.select("month", money("cost").alias("cost")).distinct()
