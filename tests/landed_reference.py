"""A plain-Python reading of landed billing exports, written from the rules alone.

It processes one file at a time in memory and serves only as an independent
check of the Spark implementation on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal, InvalidOperation

from costlens.operators.canonical import CANONICAL_ALIASES

MISSING_SERVICE = "Serviço não informado"
UNKNOWN_SERVICE = "Serviço desconhecido"
DATE_KW = ("date", "period", "periodo", "competencia", "month", "mes", "billing_period")
TOTAL_KW = ("total", "amount", "grand_total", "valor_total", "custostotais", "custos_totais")
SERVICE_KW = ("service", "servico", "product", "produto", "resource", "recurso")
PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def sp(text: str) -> str:
    """Trim spaces only, as Spark's trim does."""
    return text.strip(" ")


def decode(content: bytes) -> tuple[str, str]:
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("latin-1"), "Latin-1"
    if text.startswith("\ufeff"):
        text = text[1:]
    return text, enc


def cells(line: str) -> list[str]:
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j + 1) if j < n else -1
            out.append("".join(buf))
            if k == -1:
                return out
            i = k + 1
        else:
            k = line.find(",", i)
            if k == -1:
                out.append(line[i:])
                return out
            out.append(line[i:k])
            i = k + 1


def records(content: bytes) -> tuple[list[list[str]], str]:
    text, enc = decode(content)
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [cells(line[:-1] if line.endswith("\r") else line) for line in lines], enc


def _date(y: str, m: str, d: str) -> dt.date | None:
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def read_date(text: str | None, layouts: tuple[str, ...]) -> dt.date | None:
    if text is None:
        return None
    t = sp(text)
    for layout in layouts:
        if layout == "iso_time" and re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ].*)?", t):
            got = _date(t[0:4], t[5:7], t[8:10])
        elif layout == "iso" and re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            got = _date(t[0:4], t[5:7], t[8:10])
        elif layout == "dmy" and re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
            got = _date(t[6:10], t[3:5], t[0:2])
        elif layout == "mdy" and re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
            got = _date(t[6:10], t[0:2], t[3:5])
        elif layout == "ym" and re.fullmatch(r"\d{4}-\d{2}", t):
            got = _date(t[0:4], t[5:7], "1")
        elif layout == "my" and re.fullmatch(r"\d{2}/\d{4}", t):
            got = _date(t[3:7], t[0:2], "1")
        else:
            got = None
        if got is not None:
            return got
    return None


def slug(text: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]", "_", folded.lower())


def keyword_hit(s: str, keywords) -> bool:
    tokens = s.split("_")
    return any((kw in s) if "_" in kw else (kw in tokens) for kw in keywords)


def provider(hint: str | None, header: list[str] | None) -> str:
    if hint is not None and sp(hint) != "":
        return sp(hint).upper()
    low = [sp(h).lower() for h in header or []]
    if "lineitem/intervalusagestart" in low and "product/service" in low:
        return "OCI"
    if all(x in low for x in ("start", "end", "service", "amount")):
        return "AWS"
    return "GENERIC"


def roles(header: list[str]) -> tuple[str | None, str | None, str | None]:
    hs = [sp(h) for h in header]

    def first(test):
        return next((h for h in hs if test(h)), None)

    date = first(lambda h: h.lower() == "data") or first(lambda h: keyword_hit(slug(h), DATE_KW))
    service = first(lambda h: h == "Serviço") or first(lambda h: keyword_hit(slug(h), SERVICE_KW))
    total = first(lambda h: h == "Custos totais($)") or first(lambda h: keyword_hit(slug(h), TOTAL_KW))
    return date, service, total


def infer_date(header: list[str], data: list[list[str]]) -> str | None:
    n = len(data)
    need = max(1, int(n * 0.6))
    for pos, h in enumerate(header):
        column = [sp(r[pos]) if pos < len(r) else "" for r in data]
        if all(c == "" or PLAIN.fullmatch(c) for c in column):
            continue
        dates = sum(read_date(c, ("iso_time", "dmy", "mdy", "ym")) is not None for c in column)
        if dates >= need:
            return sp(h)
    return None


def position(header: list[str], name: str) -> int | None:
    hs = [sp(h) for h in header]
    if name in hs:
        return hs.index(name)
    low = [h.lower() for h in hs]
    return low.index(name.lower()) if name.lower() in low else None


def cell(row: list[str], pos: int | None) -> str | None:
    return row[pos] if pos is not None and pos < len(row) else None


def money(text: str | None) -> Decimal:
    if text is None or not NUMBER.fullmatch(sp(text)):
        return Decimal(0)
    try:
        value = Decimal(sp(text)).quantize(Decimal("1e-10"))
    except InvalidOperation:
        return Decimal(0)
    return value if abs(value) < Decimal(10) ** 18 else Decimal(0)


def plain_money(text: str | None) -> Decimal:
    if text is None or not PLAIN.fullmatch(sp(text)):
        return Decimal(0)
    return money(text)


def quantity(text: str | None) -> float | None:
    if text is None or not NUMBER.fullmatch(sp(text)):
        return None
    return float(sp(text))


def convert(q: float | None, units: str | None, measure: str | None) -> float | None:
    if q is None:
        return None
    u, m = (units or "").upper(), (measure or "").upper()
    if "GB_MS" in u or "GB_MS" in m:
        q = q / 2.592e9
    elif "MS" in u.split("_"):
        q = q / 3.6e6
    if "BYTE" in u:
        q = q / float(2 ** 30)
    return q


def service(text: str | None, default: str) -> str:
    return default if text is None or sp(text) == "" else text


def aliased_columns(header: list[str]) -> list[int] | None:
    """Positions of the date, service and cost column by any known spelling of their names; None unless all are there."""
    names = [sp(h).lower() for h in header]
    found = [next((names.index(a) for a in (column, *CANONICAL_ALIASES[column]) if a in names), None)
             for column in ("usage_date", "service_name", "cost_amount")]
    return None if None in found else found


def analyse(path: str, hint: str | None, content: bytes) -> dict:
    """Everything the rules say about one landed file."""
    recs, enc = records(content)
    header = recs[0] if recs else None
    data = recs[1:]
    out = {"records": [(path, i, enc, r) for i, r in enumerate(recs)], "provider": provider(hint, header),
           "roles": None, "inferred": None, "layout": None, "aws": [], "oci": [], "units": [], "generic": [],
           "wide": []}
    if header is None:
        return out
    date_col, service_col, total_col = roles(header)
    out["roles"] = (path, date_col, service_col, total_col)
    if data:
        out["inferred"] = (path, infer_date(header, data))
    oci = [position(header, h) for h in ("lineItem/intervalUsageStart", "product/service", "usage/consumedQuantity",
                                         "usage/consumedQuantityUnits", "usage/consumedQuantityMeasure")]
    aws = [position(header, h) for h in ("Start", "Service", "Amount")]
    if out["provider"] == "OCI" and oci[0] is not None and oci[1] is not None:
        out["layout"] = "OCI"
        for i, r in enumerate(data, start=1):
            q = quantity(cell(r, oci[2]))
            units, measure = cell(r, oci[3]), cell(r, oci[4])
            out["units"].append((path, i, q, units, measure, convert(q, units, measure)))
            start = cell(r, oci[0])
            day = read_date(start[:10], ("iso",)) if start is not None else None
            amount = convert(q, units, measure)
            out["oci"].append((path, i, day, service(cell(r, oci[1]), MISSING_SERVICE), 0.0 if amount is None else amount))
        return out
    if out["provider"] == "AWS" and None not in aws:
        out["layout"] = "AWS"
        for i, r in enumerate(data, start=1):
            out["aws"].append((path, i, read_date(cell(r, aws[0]), ("iso_time",)),
                               service(cell(r, aws[1]), MISSING_SERVICE), money(cell(r, aws[2]))))
        return out
    used_date = date_col if date_col is not None else (out["inferred"] or (None, None))[1]
    hs = [sp(h) for h in header]
    date_pos = hs.index(used_date) if used_date is not None else None
    service_pos = hs.index(service_col) if service_col is not None else None
    total_pos = hs.index(total_col) if total_col is not None else None
    if service_pos is not None and total_pos is not None and date_pos is not None and date_pos != service_pos:
        out["layout"] = "LONG"
        for i, r in enumerate(data, start=1):
            out["generic"].append((path, i, read_date(cell(r, date_pos), ("iso", "dmy", "ym", "my")),
                                   service(cell(r, service_pos), UNKNOWN_SERVICE), plain_money(cell(r, total_pos))))
        return out
    aliased = aliased_columns(header)
    if aliased is not None:
        out["layout"] = "LONG"
        for i, r in enumerate(data, start=1):
            day, name, amount = (cell(r, p) for p in aliased)
            out["generic"].append((path, i, read_date(day, ("iso_time", "ym", "mdy", "dmy")), service(name, UNKNOWN_SERVICE),
                                   plain_money(amount)))
        return out
    others = [p for p in range(len(header)) if p != date_pos and p != total_pos]
    if date_pos is not None and others:
        out["layout"] = "WIDE"
        for i, r in enumerate(data, start=1):
            day = read_date(cell(r, date_pos), ("iso_time", "dmy"))
            if day is None:
                continue
            for p in others:
                if p < len(r):
                    amount = money(r[p])
                    if amount > 0:
                        out["wide"].append((path, i, day, sp(header[p]), amount))
    return out
