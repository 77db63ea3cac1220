"""Landed-export jobs equal a plain-Python reading of the same files, on every test folder."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from costlens import jobs
from tests import landed_reference as ref

FOLDERS = ("sf0.001", "sf0.01", "odd")


def _expected(folder: str) -> dict[str, list[tuple]]:
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "landed_files.parquet"),
                          columns=["path", "provider_hint", "content"]).to_pylist()
    out = {k: [] for k in ("records", "providers", "roles", "inferred", "aws", "oci", "units", "generic", "wide")}
    for row in table:
        got = ref.analyse(row["path"], row["provider_hint"], row["content"])
        out["records"] += [(p, i, e, tuple(c)) for p, i, e, c in got["records"]]
        out["providers"].append((row["path"], got["provider"]))
        for key in ("aws", "oci", "units", "generic", "wide"):
            out[key] += got[key]
        if got["roles"] is not None:
            out["roles"].append(got["roles"])
        if got["inferred"] is not None:
            out["inferred"].append(got["inferred"])
    return out


EXPECTED: dict[str, dict] = {}


def expected(folder: str) -> dict:
    if folder not in EXPECTED:
        EXPECTED[folder] = _expected(folder)
    return EXPECTED[folder]


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return a is not None and b is not None and Decimal(a) == Decimal(b)
    return a == b


def _compare(spark_rows, want):
    got = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in spark_rows), key=repr)
    want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    by_key = {repr(w[:2]): w for w in want}
    for g in got:
        w = by_key.get(repr(g[:2]))
        assert w is not None, g
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


CASES = {
    "read_billing_csv": ("records", jobs.read_billing_csv),
    "detect_providers": ("providers", jobs.detect_providers),
    "detect_column_roles": ("roles", jobs.detect_column_roles),
    "infer_date_column": ("inferred", jobs.infer_date_column),
    "normalize_aws": ("aws", jobs.normalize_aws),
    "normalize_oci": ("oci", jobs.normalize_oci),
    "convert_usage_units": ("units", jobs.convert_usage_units),
    "normalize_generic": ("generic", jobs.normalize_generic),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_plain_reading(spark, folder, case):
    key, job = CASES[case]
    rows = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    _compare(rows, expected(folder)[key])


@pytest.mark.parametrize("folder", FOLDERS)
def test_wide_matches_plain_reading(spark, folder):
    rows = jobs.wide_to_long(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    got = sorted((r.path, r.record_no, r.service_name, r.usage_date, r.cost_amount) for r in rows)
    want = sorted((p, i, s, d, a) for p, i, d, s, a in expected(folder)["wide"])
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_statuses_match_plain_reading(spark, folder):
    import hashlib

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landed = pq.read_table(os.path.join(tables, "landed_files.parquet"),
                           columns=["path", "landed_at", "provider_hint", "content"]).to_pylist()
    known = set(pq.read_table(os.path.join(tables, "import_manifest.parquet"), columns=["checksum"])
                .column("checksum").to_pylist())
    first: dict[str, tuple] = {}
    for row in landed:
        digest = hashlib.sha256(row["content"]).hexdigest()
        key = (row["landed_at"], row["path"])
        if digest not in first or key < first[digest]:
            first[digest] = key
    want = []
    for row in landed:
        digest = hashlib.sha256(row["content"]).hexdigest()
        if digest in known:
            want.append((row["path"], digest, "known", 0))
        elif first[digest][1] != row["path"]:
            want.append((row["path"], digest, "duplicate", 0))
        else:
            got = ref.analyse(row["path"], row["provider_hint"], row["content"])
            rows = got[{"OCI": "oci", "AWS": "aws", "LONG": "generic"}.get(got["layout"], "wide")]
            want.append((row["path"], digest, "imported" if rows else "failed", len(rows)))
    out = jobs.import_files(spark, tables).collect()
    assert sorted((r.path, r.checksum, r.status, r.row_count) for r in out) == sorted(want)
    assert all((r.error is not None) == (r.status == "failed") for r in out)
