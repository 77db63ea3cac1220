"""Decoding, layout detection and import of small made-up billing exports."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from costlens.plans.ingest import import_files
from costlens.sources import landing, layouts
from tests.helpers import landed

# Every export below is made up for the tests.
AWS = b'"Start","End","Service","Amount","Unit"\r\n"2025-06-01","2025-07-01","Amazon S3","12.5","USD"\r\n' \
      b'"2025-06-01","2025-07-01","AWS Marketplace: ""Log Analyzer, Pro""","3","USD"\r\n' \
      b'"2025-06-01","2025-07-01","","n/d","USD"'
OCI = (b"lineItem/intervalUsageStart,product/service,usage/consumedQuantity,usage/consumedQuantityUnits,"
       b"usage/consumedQuantityMeasure\n2025-06-01T23:00Z,COMPUTE,7200000,MS,\n"
       b"2025-06-02T00:00Z,BLOCK_STORAGE,2592000000,GB_MS,\n2025-06-02T00:00Z,NETWORK,2147483648,BYTES,\n"
       b"2025-06-03T00:00Z,LOGGING,5,ITEMS,\nbad,LOGGING,,ITEMS,\n")
GENERIC = "Competência,Produto,Valor Total\n2024-01,Servidor Virtual,10.50\n02/2024,,n/d\n2024-03,Backup,\"1,5\"\n" \
          "mês 13,Backup,7\n".encode("latin-1")
WIDE = "\ufeffData,S3($),EC2-Instâncias($),Custos totais($)\r\n2025-06-01,1.5,0,999\r\n01/06/2025,,2,3\r\n" \
       "Total,10,10,20\r\n".encode("utf-8")
BY_VALUE = "Serviço,S3($),Reserva Anual,Custos totais($)\n2023-11-11,1.8,9234,0\n2023-11-12,-2,3846,0\n".encode()
HTML = b"<html><body>Access denied</body></html>\r\n"


def _files(spark):
    return landed(spark, [
        ("/l/1/aws.csv", "aws.csv", "2025-07-01T00:00:00", "aws", AWS),
        ("/l/2/oci.csv", "oci.csv", "2025-07-02T00:00:00", None, OCI),
        ("/l/3/generic.csv", "generic.csv", "2025-07-03T00:00:00", None, GENERIC),
        ("/l/4/wide.csv", "wide.csv", "2025-07-04T00:00:00", None, WIDE),
        ("/l/5/copy.csv", "copy-of-wide.csv", "2025-07-05T00:00:00", None, WIDE),
        ("/l/6/by_value.csv", "by_value.csv", "2025-07-06T00:00:00", None, BY_VALUE),
        ("/l/7/error.csv", "error.csv", "2025-07-07T00:00:00", None, HTML),
        ("/l/8/empty.csv", "empty.csv", "2025-07-08T00:00:00", None, b""),
    ])


def test_csv_records_and_cells(spark):
    rows = {(r.path, r.record_no): r for r in landing.read_billing_csv(_files(spark)).collect()}
    assert rows[("/l/1/aws.csv", 2)].cells[2] == 'AWS Marketplace: "Log Analyzer, Pro"'
    assert rows[("/l/1/aws.csv", 3)].cells == ["2025-06-01", "2025-07-01", "", "n/d", "USD"]
    assert rows[("/l/3/generic.csv", 0)].encoding == "Latin-1"
    assert rows[("/l/3/generic.csv", 0)].cells[0] == "Competência"
    assert rows[("/l/4/wide.csv", 0)].cells[0] == "Data"
    assert ("/l/8/empty.csv", 0) not in rows
    assert max(n for p, n in rows if p == "/l/1/aws.csv") == 3


def test_providers_roles_and_inferred_dates(spark):
    files = _files(spark)
    records = landing.read_billing_csv(files)
    providers = {r.path: r.provider for r in layouts.detect_providers(files, records).collect()}
    assert providers["/l/1/aws.csv"] == "AWS" and providers["/l/2/oci.csv"] == "OCI"
    assert providers["/l/3/generic.csv"] == "GENERIC" and providers["/l/8/empty.csv"] == "GENERIC"
    roles = {r.path: r for r in layouts.detect_column_roles(records).collect()}
    assert (roles["/l/3/generic.csv"].date_column, roles["/l/3/generic.csv"].service_column,
            roles["/l/3/generic.csv"].total_column) == ("Competência", "Produto", "Valor Total")
    assert roles["/l/6/by_value.csv"].service_column == "Serviço" and roles["/l/6/by_value.csv"].date_column is None
    inferred = {r.path: r.date_column for r in layouts.infer_date_column(records).collect()}
    assert inferred["/l/6/by_value.csv"] == "Serviço"


def test_unit_conversion(spark):
    files = _files(spark)
    out = {r.record_no: r.converted for r in layouts.convert_usage_units(files, landing.read_billing_csv(files))
           .collect()}
    assert out[1] == pytest.approx(2.0) and out[2] == pytest.approx(1.0)
    assert out[3] == pytest.approx(2.0) and out[4] == pytest.approx(5.0) and out[5] is None


def test_layout_normalizers(spark):
    files = _files(spark)
    records = landing.read_billing_csv(files)
    aws = {r.record_no: r for r in layouts.normalize_aws(files, records).collect()}
    assert aws[1].cost_amount == Decimal("12.5") and aws[1].usage_date == dt.date(2025, 6, 1)
    assert aws[3].service_name == "Serviço não informado" and aws[3].cost_amount == Decimal(0)
    oci = {r.record_no: r for r in layouts.normalize_oci(files, records).collect()}
    assert oci[1].usage_date == dt.date(2025, 6, 1) and oci[5].usage_date is None and oci[5].cost_amount == 0.0
    generic = {r.record_no: r for r in layouts.normalize_generic(files, records).collect()}
    assert generic[1].cost_amount == Decimal("10.5") and generic[2].usage_date == dt.date(2024, 2, 1)
    assert generic[2].service_name == "Serviço desconhecido" and generic[2].cost_amount == Decimal(0)
    assert generic[3].cost_amount == Decimal(0) and generic[4].usage_date is None
    wide = {(r.path, r.record_no, r.service_name): r.cost_amount for r in layouts.wide_to_long(files, records).collect()}
    assert wide[("/l/4/wide.csv", 1, "S3($)")] == Decimal("1.5")
    assert wide[("/l/4/wide.csv", 2, "EC2-Instâncias($)")] == Decimal(2)
    assert not any(k[2] == "Custos totais($)" for k in wide)
    assert not any(k[1] == 3 and k[0] == "/l/4/wide.csv" for k in wide)
    assert wide[("/l/6/by_value.csv", 1, "Reserva Anual")] == Decimal(9234)
    assert ("/l/6/by_value.csv", 2, "S3($)") not in wide


def test_folder_import_batch_and_stream_agree(spark):
    from costlens.sources.landing import read_landing_folder
    from costlens.streaming.landing import landing_results, start_folder_import

    folder = tempfile.mkdtemp(prefix="costlens-landing-")
    # Made-up exports written as files, one of them twice under another name.
    for name, content in (("aws.csv", AWS), ("wide.csv", WIDE), ("copy.csv", WIDE), ("error.csv", HTML)):
        with open(f"{folder}/{name}", "wb") as handle:
            handle.write(content)
    batch_store = tempfile.mkdtemp(prefix="costlens-store-")
    batch = {r.path.split("/")[-1]: r for r in import_files(spark, read_landing_folder(spark, folder),
                                                            batch_store).collect()}
    assert batch["aws.csv"].status == "imported" and batch["error.csv"].status == "failed"
    assert sorted(batch[n].status for n in ("wide.csv", "copy.csv")) == ["duplicate", "imported"]
    stream_store = tempfile.mkdtemp(prefix="costlens-store-")
    start_folder_import(spark, folder, stream_store, f"{stream_store}/_checkpoint").awaitTermination()
    streamed = {r.path.split("/")[-1]: (r.status, r.row_count) for r in landing_results(spark, stream_store).collect()}
    assert streamed == {n: (r.status, r.row_count) for n, r in batch.items()}
