"""What imports lose, what OCI charges per unit, and where the old table's money went, against plain readings."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from costlens import jobs
from costlens.session import fresh_dir, read_table
from costlens.sources.import_losses import import_losses
from costlens.sources.landing import read_billing_csv
from tests import landed_reference as ref
from tests.conftest import data_dir
from tests.helpers import landed


def _landed(folder):
    return pq.read_table(os.path.join(data_dir(folder), "landed_files.parquet")).to_pylist()


def _expected_losses(row):
    got = ref.analyse(row["path"], row["provider_hint"], row["content"])
    if got["layout"] is None:
        return (row["path"], None, 0, 0, 0, Decimal(0), 0)
    records, _ = ref.records(row["content"])
    header, data = records[0], records[1:]
    layout, undated, unreadable, dropped, wrong = got["layout"], 0, 0, Decimal(0), 0
    if layout != "WIDE":
        rows = {"OCI": got["oci"], "AWS": got["aws"], "LONG": got["generic"]}[layout]
        undated = sum(r[2] is None for r in rows)
        date_col, _, total_col = ref.roles(header)
        names = {"OCI": "usage/consumedQuantity", "AWS": "Amount"}
        aliased = ref.aliased_columns(header)
        long_at = None if layout != "LONG" else header_position(header, total_col) if is_long(header, data) else aliased[2]
        at = ref.position(header, names[layout]) if layout in names else long_at
        number = ref.PLAIN if layout == "LONG" else ref.NUMBER
        unreadable = sum(bool(ref.sp(ref.cell(r, at) or "")) and not number.fullmatch(ref.sp(ref.cell(r, at))) for r in data)
        return (row["path"], layout.lower(), len(data), undated, unreadable, dropped, wrong)
    date_col, _, total_col = ref.roles(header)
    date_at = header_position(header, date_col or ref.infer_date(header, data))
    total_at = header_position(header, total_col) if total_col else None
    for r in data:
        day = ref.read_date(ref.cell(r, date_at), ("iso_time", "dmy"))
        cells = [ref.sp(c) for i, c in enumerate(r[:len(header)]) if i not in (date_at, total_at)]
        amounts = [ref.money(c) for c in cells]
        undated += day is None
        unreadable += sum(bool(c) and not ref.NUMBER.fullmatch(c) for c in cells)
        dropped += sum(a for a in amounts if day is None or a < 0)
        total = ref.cell(r, total_at)
        wrong += bool(total and ref.NUMBER.fullmatch(ref.sp(total)) and abs(ref.money(total) - sum(amounts)) > Decimal("0.01"))
    return (row["path"], "wide", len(data), undated, unreadable, dropped, wrong)


def header_position(header, name):
    return [ref.sp(h) for h in header].index(name)


def is_long(header, data):
    date_col, service_col, total_col = ref.roles(header)
    date_col = date_col or ref.infer_date(header, data)
    return None not in (date_col, service_col, total_col) and date_col != service_col


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_losses_equal_a_plain_reading(spark, folder):
    got = sorted(map(tuple, jobs.import_losses(spark, data_dir(folder)).collect()))
    assert got == sorted(map(_expected_losses, _landed(folder)))


def test_faulty_records_are_quarantined_with_their_reasons(spark):
    # A made-up wide export.
    text = "Data,S3($),EC2($),Custos totais($)\n2025-06-01,1.5,-2,-0.5\nTotal,10,n/d,10\n2025-06-02,1,1,3\n2025-06-03,1,1,2\n"
    files = landed(spark, [("/l/w", "w.csv", "2025-07-01", None, text.encode()), ("/l/e", "e.csv", "2025-07-01", None, b"")])
    folder = fresh_dir(spark, "faulty")
    found = import_losses(files, read_billing_csv(files), folder).orderBy("path").collect()
    assert [tuple(r) for r in found] == [("/l/e", None, 0, 0, 0, 0, 0), ("/l/w", "wide", 4, 1, 1, Decimal(8), 1)]
    assert sorted(map(tuple, spark.read.parquet(folder).select("record_no", "reason").collect())) == [
        (1, "amounts without a cost row"), (2, "amounts without a cost row"), (2, "unreadable amount"), (2, "unreadable or missing date"), (3, "wrong total")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_unit_prices_equal_a_plain_reading(spark, folder):
    sums, seen = defaultdict(lambda: [0.0, 0.0]), set()
    for row in sorted(_landed(folder), key=lambda r: r["path"]):
        got, (records, _) = ref.analyse(row["path"], row["provider_hint"], row["content"]), ref.records(row["content"])
        if got["layout"] != "OCI" or row["content"] in seen or ref.position(records[0], "cost/myCost") is None:
            continue
        seen.add(row["content"])
        at = {name: ref.position(records[0], name) for name in ("cost/myCost", "cost/currencyCode", "product/region")}
        for cells, (_, _, day, service, _), (_, _, quantity, units, measure, converted) in zip(records[1:], got["oci"], got["units"]):
            cost = ref.quantity(ref.cell(cells, at["cost/myCost"]))
            if quantity is not None and cost is not None:
                upper = lambda text: ref.sp(text or "").upper()
                key = (day.strftime("%Y-%m") if day else "Sem data", service, ref.cell(cells, at["product/region"]) or "", upper(units), upper(measure),
                       upper(ref.cell(cells, at["cost/currencyCode"])) or "USD")
                sums[key][0] += converted
                sums[key][1] += cost
    rows = {tuple(r)[:6]: r for r in jobs.oci_unit_prices(spark, data_dir(folder)).collect()}
    assert rows.keys() == sums.keys()
    price = {key: cost / quantity if quantity else None for key, (quantity, cost) in sums.items()}
    for key, row in rows.items():
        earlier = [k for k in price if k[1:] == key[1:] and k[0] < key[0] and price[k]]
        change = (price[key] / price[max(earlier)] - 1) * 100 if earlier and key[0] != "Sem data" and price[key] is not None else None
        assert tuple(row)[6:] == tuple(None if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for v in (*sums[key], price[key], change))
