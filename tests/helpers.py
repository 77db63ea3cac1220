"""Builders of small made-up billing tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

from costlens.operators.canonical import normalize_cost_lines

LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("exported_at", TimestampType()),
    StructField("usage_date", DateType()),
    StructField("cloud_provider", StringType()),
    StructField("account_id", StringType()),
    StructField("account_name", StringType()),
    StructField("service_name", StringType()),
    StructField("cost_amount", DecimalType(28, 10)),
    StructField("currency", StringType()),
    StructField("region", StringType()),
    StructField("tags", StringType()),
])

LANDED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("file_name", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("provider_hint", StringType()),
    StructField("content", BinaryType()),
])


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def lines(spark: SparkSession, rows) -> DataFrame:
    """Raw billing lines from (usage_date, provider, service, cost[, account]) tuples; all values made up."""
    out = []
    for i, r in enumerate(rows):
        usage, provider, service, cost = r[:4]
        account = r[4] if len(r) > 4 else "111111111111"
        out.append((i + 1, "test-export.csv", dt.datetime(2025, 1, 1), day(usage) if isinstance(usage, str) else usage,
                    provider, account, None, service, None if cost is None else Decimal(str(cost)), "USD", None, None))
    return spark.createDataFrame(out, LINES_SCHEMA)


def costs(spark: SparkSession, rows) -> DataFrame:
    """Canonical rows of made-up billing lines."""
    return normalize_cost_lines(lines(spark, rows))


def landed(spark: SparkSession, files) -> DataFrame:
    """Landed files from (path, file_name, landed_at, hint, bytes) tuples; contents made up."""
    return spark.createDataFrame([(p, n, dt.datetime.fromisoformat(t), h, bytearray(b)) for p, n, t, h, b in files],
                                 LANDED_SCHEMA)
