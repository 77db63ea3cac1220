"""Physical-plan checks: native expressions, partition pruning, pruned scans and distributed top-k."""

from __future__ import annotations

import tempfile

import pytest

from costlens import jobs
from costlens.operators import filters as flt
from costlens.operators.canonical import read_canonical, write_canonical

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = ["daily_totals", "service_totals", "overall_metrics", "service_shares", "monthly_evolution",
           "service_stats", "monthly_totals", "monthly_trend", "cloud_share", "category_cloud_matrix",
           "category_summary", "top_services", "top_services_recent", "cost_hierarchy", "shares_with_others",
           "monthly_top_with_others", "mom_anomalies", "zscore_anomalies", "linear_forecast", "recommendations",
           "period_kpis_by_account", "forecast_by_account", "mom_anomalies_by_account", "dimension_values",
           "cost_details", "answer_questions", "classify_questions", "read_billing_csv", "normalize_generic"]


@pytest.fixture(scope="module")
def explain():
    def run(df) -> str:
        import io
        import contextlib
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            df.explain("formatted")
        return buffer.getvalue()
    return run


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, small_tables, explain, name):
    plan = explain(getattr(jobs, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_only_the_forest_runs_python(spark, small_tables, explain):
    assert "FlatMapGroupsInPandas" in explain(jobs.isolation_forest_anomalies(spark, small_tables))


def test_period_filter_prunes_month_partitions(spark, small_tables, explain):
    path = tempfile.mkdtemp(prefix="costlens-canonical-") + "/costs"
    write_canonical(jobs.canonical_costs(spark, small_tables), path)
    stored = read_canonical(spark, path)
    plan = explain(flt.filter_period(stored, "2024-01-01", "2024-03-31"))
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan.split("PartitionFilters:")[1]
    assert flt.filter_period(stored, "2024-01-01", "2024-03-31").count() == flt.filter_period(
        jobs.canonical_costs(spark, small_tables), "2024-01-01", "2024-03-31").count()


def test_scans_read_only_needed_columns(spark, small_tables, explain):
    plan = explain(jobs.top_services(spark, small_tables))
    schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "tags" not in schema and "account_name" not in schema and "exported_at" not in schema
