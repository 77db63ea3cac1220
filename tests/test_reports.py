"""Hand-computed report cases on small made-up cost tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costlens.operators import aggregates as agg
from costlens.operators import filters as flt
from costlens.operators.canonical import categorize_services
from tests.helpers import costs, day


def test_categories_follow_rule_order(spark):
    rows = costs(spark, [("2025-01-01", "AWS", name, 1) for name in
                         ("Amazon API Gateway", "AWS Data Pipeline", "CloudWatch Logs", "Tax", "", None)])
    got = {r.service_name: r.service_category for r in categorize_services(rows).collect()}
    assert got["Amazon API Gateway"] == "network"
    assert got["AWS Data Pipeline"] == "managed"
    assert got["CloudWatch Logs"] == "storage"
    assert got["Tax"] == "other"
    assert got[""] == "other"
    assert got["Serviço não informado"] == "other"


def test_canonical_defaults(spark):
    rows = costs(spark, [(None, " aws ", None, None, "  "), ("2025-03-04", None, "S3", "2.5", None)]).collect()
    undated = [r for r in rows if r.usage_date is None][0]
    assert undated.month == "Sem data" and undated.cloud_provider == "AWS"
    assert undated.service_name == "Serviço não informado" and undated.cost_amount == Decimal(0)
    assert undated.account_scope == "test-export.csv"
    dated = [r for r in rows if r.usage_date is not None][0]
    assert dated.cloud_provider == "UNKNOWN" and dated.month == "2025-03"


def test_date_window_anchored_on_latest_date(spark):
    rows = costs(spark, [("2023-06-01", "AWS", "EC2", 1), ("2024-02-10", "AWS", "EC2", 1)])
    w30 = flt.date_window(rows, "30d").first()
    assert (w30.start_date, w30.end_date) == (day("2024-01-12"), day("2024-02-10"))
    w3 = flt.date_window(rows, "3m").first()
    assert (w3.start_date, w3.end_date, w3.days) == (day("2023-12-01"), day("2024-02-29"), 91)
    assert flt.date_window(rows, "whatever").first() == w3
    custom = flt.date_window(rows, "custom", ("2024-01-31", "2024-01-01")).first()
    assert (custom.start_date, custom.end_date, custom.days) == (day("2024-01-01"), day("2024-01-31"), 31)
    half = flt.date_window(rows, "custom", (None, "2024-01-31")).first()
    assert half.start_date is None and half.days is None
    empty = flt.date_window(costs(spark, [(None, "AWS", "EC2", 1)]), "3m").first()
    assert empty.start_date is None and empty.end_date is None and empty.days is None


def test_trailing_months_cut_off_is_inclusive(spark):
    rows = costs(spark, [(f"2024-{m:02d}-01", "AWS", "EC2", 1) for m in range(1, 8)] + [(None, "AWS", "EC2", 1)])
    kept = sorted(r.usage_date for r in flt.filter_trailing_months(rows, 3).collect())
    assert kept == [day("2024-04-01"), day("2024-05-01"), day("2024-06-01"), day("2024-07-01")]


def test_service_stats_count_missing_days_as_zero(spark):
    rows = costs(spark, [("2025-01-01", "AWS", "A", 10), ("2025-01-01", "AWS", "B", 4), ("2025-01-02", "AWS", "B", 6)])
    a = [r for r in agg.service_stats(rows).collect() if r.service_name == "A"][0]
    assert a.total_cost == Decimal(10) and a.average_cost == 5.0
    assert a.max_cost == Decimal(10) and a.min_cost == Decimal(0) and a.record_count == 2
    assert a.percent == pytest.approx(50.0)


def test_standard_providers_and_shares(spark):
    rows = costs(spark, [("2025-01-01", "AWS", "EC2", 60), ("2025-01-01", "GCP", "Compute Engine", 40)])
    trend = agg.monthly_trend(rows).first()
    assert trend.total == Decimal("60.00") and trend.AWS == Decimal("60.00") and trend.OCI == Decimal("0.00")
    share = {r.cloud_provider: (r.cost, r.percent) for r in agg.cloud_share(rows).collect()}
    assert set(share) == {"AWS", "OCI", "AZURE"}
    assert share["AWS"] == (Decimal("60.00"), 60.0) and share["OCI"] == (Decimal("0.00"), 0.0)
    matrix = {(r.service_category, r.cloud_provider) for r in agg.category_cloud_matrix(rows).collect()}
    assert ("compute", "GCP") in matrix and ("compute", "AZURE") in matrix


def test_statistics_table_keeps_names_that_differ_in_case(spark):
    rows = costs(spark, [("2025-01-01", "AWS", "S3", 1), ("2025-01-01", "AWS", "s3", 2), ("2025-01-02", "AWS", "S3", 3)])
    assert {r.statistic: r.services for r in agg.statistics_table(rows).collect()} == {
        "sum": {"S3": 4, "s3": 2}, "mean": {"S3": 2, "s3": 1}, "max": {"S3": 3, "s3": 2}, "min": {"S3": 1, "s3": 0}}
    table = agg.statistics_table(rows, ["S3", "s3"])
    assert table.columns == ["statistic", "S3", "s3"]
    assert [tuple(r) for r in table.collect()] == [("sum", 4.0, 2.0), ("mean", 2.0, 1.0), ("max", 3.0, 2.0),
                                                  ("min", 1.0, 0.0)]


def _rounded(row) -> tuple:
    """Row values with doubles rounded: sums of squares may differ in the last bit between plans."""
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)
