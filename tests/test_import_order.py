"""Imports in any order and of any file size end as one import of everything does."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from costlens import jobs
from costlens.plans.ingest import import_files
from tests import landed_reference as ref
from tests.conftest import data_dir
from tests.test_ingest import AWS

STORED = ("filename", "import_provider", "usage_date", "cloud_provider", "account_scope", "service_name", "cost_amount", "line_id")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_imported_costs_equal_a_plain_reading(spark, folder):
    tables = data_dir(folder)
    statuses = {r.path for r in jobs.import_files(spark, tables).where("status = 'imported'").collect()}
    want, files = defaultdict(float), defaultdict(set)
    for row in pq.read_table(os.path.join(tables, "landed_files.parquet")).to_pylist():
        if row["path"] in statuses:
            got = ref.analyse(row["path"], row["provider_hint"], row["content"])
            for _, _, day, *_, amount in got["oci"] + got["aws"] + got["generic"] + [(p, i, d, s, a) for p, i, d, s, a in got["wide"]]:
                key = (got["provider"], day.strftime("%Y-%m") if day else "Sem data")
                want[key] += float(amount)
                files[key].add(row["path"])
    providers = {r["import_id"]: r["cloud_provider"].strip(" ").upper() or "UNKNOWN"
                 for r in pq.read_table(os.path.join(tables, "import_manifest.parquet")).to_pylist()}
    for r in jobs.read_legacy_costs(spark, tables).collect():
        if r.file_id in providers:
            key = (providers[r.file_id], r.usage_date.strftime("%Y-%m"))
            want[key] += float(r.cost_amount)
            files[key].add(r.file_id)
    got = {(r.cloud_provider, r.month): (r.files, r.cost) for r in jobs.imported_costs_report(spark, tables).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(v) for k, v in files.items()}
    assert all(got[k][1] == pytest.approx(v, rel=1e-9, abs=1e-12) for k, v in want.items())
