"""Every filter and optional parameter on a few made-up lines, so that one that keeps all rows fails."""

from __future__ import annotations

from decimal import Decimal

import pytest

from costlens.operators import aggregates as agg
from costlens.operators import filters as flt
from costlens.streaming.monthly_totals import read_monthly_totals, start_monthly_totals
from tests.helpers import costs, day, lines

LINES = [("2024-01-15", "AWS", "S3", 1, "a"), ("2024-02-10", "OCI", "EC2", 2, "b"), ("2025-01-05", "AWS", "EC2", 4, "a"),
         (None, "AWS", "S3", 8, "b")]


@pytest.fixture(scope="module")
def rows(spark):
    return costs(spark, LINES).cache()


@pytest.mark.parametrize("keep, want", [
    (lambda c: flt.filter_period(c), [1, 2, 3, 4]),
    (lambda c: flt.filter_period(c, start="2024-02-10"), [2, 3]),
    (lambda c: flt.filter_period(c, end="2024-02-10"), [1, 2]),
    (lambda c: flt.filter_period(c, "2024-01-16", "2025-01-04"), [2]),
    (lambda c: flt.filter_services(c, ["S3"]), [1, 4]),
    (lambda c: flt.filter_services(c, ["s3"]), []),
    (lambda c: flt.filter_services(c, []), [1, 2, 3, 4]),
    (lambda c: flt.filter_month_year(c, month=1), [1, 3]),
    (lambda c: flt.filter_month_year(c, year=2024), [1, 2]),
    (lambda c: flt.filter_month_year(c, 1, 2024), [1]),
    (lambda c: flt.filter_provider(c, " aws "), [1, 3, 4]),
    (lambda c: flt.filter_cloud_window(c, "OCI", "30d"), [2]),
    (lambda c: flt.filter_cloud_window(c, None, "custom", ("2024-02-01", None)), [2, 3]),
    (lambda c: flt.cost_details(c, services=["EC2"]), [2, 3]),
    (lambda c: flt.cost_details(c, accounts=["a"]), [1, 3]),
    (lambda c: flt.cost_details(c, services=["S3"], accounts=["b"]), [4]),
    (lambda c: flt.cost_details(c, regions=["nowhere"]), []),
])
def test_filters_keep_what_they_name(rows, keep, want):
    assert sorted(r.line_id for r in keep(rows).collect()) == want


def test_details_are_numbered_by_date_with_undated_lines_last(rows):
    assert sorted((r.position, r.line_id) for r in flt.cost_details(rows).collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize("asked, want", [
    (("2023-01-01", "2024-12-31"), ("2024-01-15", "2024-12-31")),
    (("2024-03-01", "2026-01-01"), ("2024-03-01", "2025-01-05")),
    (("2020-01-01", "2020-12-31"), ("2024-01-15", "2025-01-05")),
    (("2024-03-01", None), ("2024-01-15", "2025-01-05")),
])
def test_a_requested_range_is_clamped_to_the_data(rows, asked, want):
    found = flt.date_bounds(rows, *asked).first()
    assert (found.range_start, found.range_end) == tuple(map(day, want))


def test_reports_of_a_month_or_year(rows):
    assert agg.period_total(rows, month=1).first().total_cost == Decimal(5)
    assert agg.period_total(rows, year=2024).first().total_cost == Decimal(3)
    year = agg.period_summary(rows, year=2024).first()
    assert (year.n_dates, year.total_cost) == (2, Decimal(3))
    assert [tuple(s) for s in year.top_services] == [("EC2", Decimal(2)), ("S3", Decimal(1))]
    assert len(agg.period_summary(rows, year=2024, top_n=1).first().top_services) == 1


def test_monthly_series_of_a_named_service(rows):
    assert [tuple(r) for r in agg.service_monthly_series(rows, "EC2").collect()] == [
        ("2024-02", Decimal(2)), ("2025-01", Decimal(4))]


def test_stacks_hold_every_pair_of_month_and_provider(rows):
    found = {(r.month, r.stack): r.cost for r in agg.monthly_stacked(rows).collect()}
    assert len(found) == 8 and found["2024-02", "OCI"] == 2 and found["2024-02", "AWS"] == 0


def test_monthly_totals_stay_readable_over_several_triggers(spark, tmp_path):
    arriving = lines(spark, LINES)
    for one in (1, 2, 3, 4):
        arriving.where(f"line_id = {one}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
    start_monthly_totals(spark, f"{tmp_path}/lines", arriving.schema, f"{tmp_path}/totals", f"{tmp_path}/state",
                         files_per_trigger=1).awaitTermination()
    assert {r.month: r.cost for r in read_monthly_totals(spark, f"{tmp_path}/totals").collect()} == {
        "2024-01": 1, "2024-02": 2, "2025-01": 4, "Sem data": 8}
    # Each trigger leaves the table that a reader may still be at.
    assert spark.read.parquet(f"{tmp_path}/totals").select("batch").distinct().count() == 4
