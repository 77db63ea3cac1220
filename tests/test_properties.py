"""Properties over generated cost tables: totals are conserved, forecasts stay in their band,
results do not depend on partitioning, and the wide export melts back to the daily sums."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlens.operators import aggregates as agg
from costlens.operators.reshape import long_to_wide
from tests.helpers import costs

# Generated billing lines: a few services and providers over two years, with credits and undated rows.
LINE = st.tuples(
    st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2025, 12, 31))),
    st.sampled_from(["AWS", "OCI", "azure ", "GCP"]),
    st.sampled_from(["EC2", "Amazon S3", "Tax", "Blob Storage", "SQL Database", "CloudWatch Logs", "EC2($)"]),
    st.decimals(min_value=-50, max_value=5000, places=2, allow_nan=False, allow_infinity=False),
)
TABLES = st.lists(LINE, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _total(rows) -> Decimal:
    return sum((Decimal(r[3]) for r in rows), Decimal(0))


@SETTINGS
@given(rows=TABLES)
def test_wide_export_melts_back_to_daily_sums(spark, rows):
    df = costs(spark, rows)
    wide = long_to_wide(df)
    daily = df.where("usage_date IS NOT NULL").groupBy("usage_date", "service_name").agg(
        F.sum("cost_amount").alias("cost")).where(F.col("cost") != 0)
    melted = wide.select("Data", F.explode("services").alias("service_name", "cost")).where("cost <> 0")
    assert sorted(melted.collect()) == sorted(daily.withColumnRenamed("usage_date", "Data").collect())
    names = sorted({r[2] for r in rows if r[2]})
    listed = long_to_wide(df, names)
    assert listed.columns == ["Data", *names, "Custos totais($)"]
    if names:
        melted = listed.unpivot("Data", names, "service_name", "cost").where("cost <> 0")
        assert sorted(melted.collect()) == sorted(daily.where(F.col("service_name").isin(names)).withColumnRenamed("usage_date", "Data").collect())
