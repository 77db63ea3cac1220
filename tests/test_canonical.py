"""Alias-driven normalization of loose cost tables and the small table helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from costlens.operators.canonical import normalize_costs, order_by_month, union_datasets, with_month
from costlens.sources import landing, layouts
from tests.helpers import costs
from tests.test_ingest import _files


def _alias_export(spark):
    # A made-up export with aliased, padded and mixed-case headers and two cost columns.
    return spark.createDataFrame(
        [("2025-03-22", "857459065648", "Amazon Redshift", "2.5", "0.3", "USD", "eu-west-1", '{"team":"x"}'),
         ("03/26/2025", "", None, "n/d", "1", None, None, None)],
        "` Usage_Start_Date` string, LinkedAccountId string, ProductName string, Cost string, "
        "UnblendedCost string, CurrencyCode string, AWSRegion string, resource_tags string")


def test_aliases_pick_the_first_present_column(spark):
    rows = normalize_costs(_alias_export(spark), cloud_provider=" aws ").collect()
    first, second = rows
    assert first.usage_date == dt.date(2025, 3, 22) and first.month == "2025-03"
    assert (first.cloud_provider, first.account_scope, first.service_name) == ("AWS", "857459065648", "Amazon Redshift")
    assert first.cost_amount == Decimal("2.5") and first.region == "eu-west-1" and first.tags == '{"team":"x"}'
    assert first.service_category == "other"
    assert second.usage_date == dt.date(2025, 3, 26) and second.account_scope == "aws_account"
    assert second.service_name == "Serviço não informado" and second.cost_amount == Decimal(0)
    assert second.currency == "USD"


def test_union_uses_file_names_for_missing_accounts(spark):
    bare = spark.createDataFrame([("2025-01-01", "EC2", "3")], "Data string, Service string, Amount string")
    out = union_datasets({"a.csv": bare, "b.csv": bare}).collect()
    assert sorted(r.account_scope for r in out) == ["a.csv", "b.csv"]
    assert all(r.cloud_provider == "UNKNOWN" for r in out)


def test_month_helpers(spark):
    rows = costs(spark, [("2025-02-01", "AWS", "EC2", 1), (None, "AWS", "EC2", 1), ("2024-12-01", "AWS", "EC2", 1)])
    labelled = with_month(rows.drop("month")).collect()
    assert sorted(r.month for r in labelled) == ["2024-12", "2025-02", "Sem data"]
    assert [r.month for r in order_by_month(rows).collect()] == ["2024-12", "2025-02", "Sem data"]


def test_normalize_auto_labels_each_layout(spark):
    files = _files(spark)
    out = layouts.normalize_auto(files, landing.read_billing_csv(files))
    assert {r.path: r.layout for r in out.select("path", "layout").distinct().collect()} == {
        "/l/1/aws.csv": "AWS", "/l/2/oci.csv": "OCI", "/l/3/generic.csv": "LONG", "/l/4/wide.csv": "WIDE",
        "/l/5/copy.csv": "WIDE", "/l/6/by_value.csv": "WIDE"}
