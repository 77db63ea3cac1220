"""Layout detection and normalization of landed billing exports.

Input is the record table of ``read_billing_csv`` (path, record_no, cells).
Per-file facts (provider, column roles, column positions) are computed from
the header records, one small row per file, and joined back to the data
records by path; adaptive execution broadcasts that side when it is small
and splits a very large file's records when its path is a hot key. Cells are
picked by position with ``element_at``, so no layout ever needs a Python
parser or a per-file driver loop.

Layouts, tried in order: OCI usage reports, AWS cost-explorer exports,
long generic exports (date, service and cost columns, found by role keywords,
by value or by any known alias of their names) and wide exports (one column
per service). Where a header names an account, region, currency or tags, the
normalizers can pass those cells on with each cost row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions import MONEY, slug
from costlens.functions.dates import (DAY_FIRST, ISO_DAY, ISO_MONTH, MONTH_FIRST, MONTH_YEAR, is_date_text,
                                      parse_date_text)
from costlens.labels import MISSING_SERVICE, UNKNOWN_SERVICE
from costlens.operators.canonical import CANONICAL_ALIASES

OCI_REQUIRED = ("lineitem/intervalusagestart", "product/service")
AWS_REQUIRED = ("start", "end", "service", "amount")

# Column-role keywords matched against header slugs. A keyword holding '_'
# matches as a substring; any other must equal a whole '_'-separated token.
DATE_KEYWORDS = ("date", "period", "periodo", "competencia", "month", "mes", "billing_period")
TOTAL_KEYWORDS = ("total", "amount", "grand_total", "valor_total", "custostotais", "custos_totais")
SERVICE_KEYWORDS = ("service", "servico", "product", "produto", "resource", "recurso")
# Header names that take a role outright, before any keyword.
EXACT_DATE = "data"  # compared lower-cased
EXACT_SERVICE = "Serviço"
EXACT_TOTAL = "Custos totais($)"

PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Canonical columns that an export must name to be read as a long table by its aliases.
NEEDED = ("usage_date", "service_name", "cost_amount")
# Canonical columns that a cost row may carry besides its date, service and amount.
DETAILS = ("account_scope", "account_name", "region", "currency", "tags")
# How aliased date columns are written.
ALIASED_DATES = (ISO_DAY, ISO_MONTH, MONTH_FIRST, DAY_FIRST)

# OCI consumed-quantity conversions.
MS_PER_HOUR = 3.6e6
GB_MS_PER_GB_MONTH = 2.592e9
BYTES_PER_GIB = float(2 ** 30)


def headers(records: DataFrame) -> DataFrame:
    """One row per file with a header: (path, headers) with the cells of record 0."""
    return records.where(F.col("record_no") == 0).select("path", F.col("cells").alias("headers"))


def data_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("record_no") > 0)


def _trimmed(arr: Column) -> Column:
    return F.transform(arr, lambda h: F.trim(h))


def _lowered(arr: Column) -> Column:
    return F.transform(arr, lambda h: F.lower(F.trim(h)))


def _has_all(arr: Column, names) -> Column:
    return F.size(F.array_except(F.array(*[F.lit(n) for n in names]), arr)) == 0


def canonical_positions(header: Column) -> Column:
    """The 1-based position of the header that each canonical column is read from, as a struct; null where there is none."""
    names = _lowered(header)
    return F.struct(*[F.coalesce(*[
        F.nullif(F.array_position(names, alias), F.lit(0).cast("long")) for alias in (column, *aliases)]).cast("int").alias(column)
        for column, aliases in CANONICAL_ALIASES.items()])


def has_cost_columns(named: Column) -> Column:
    """Whether ``canonical_positions`` found a date, a service and a cost column."""
    return named["usage_date"].isNotNull() & named["service_name"].isNotNull() & named["cost_amount"].isNotNull()


def detect_providers(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Provider of every landed file: the uploader's hint when given, else OCI, AWS or GENERIC by headers."""
    hint = F.upper(F.trim(F.col("provider_hint")))
    lower = _lowered(F.coalesce(F.col("headers"), F.array().cast("array<string>")))
    by_headers = (F.when(_has_all(lower, OCI_REQUIRED), F.lit("OCI"))
                  .when(_has_all(lower, AWS_REQUIRED), F.lit("AWS")).otherwise(F.lit("GENERIC")))
    provider = F.when(hint.isNotNull() & (hint != ""), hint).otherwise(by_headers)
    joined = landed.select("path", "provider_hint").join(headers(records), "path", "left")
    return joined.select("path", provider.alias("provider"))


def _keyword_test(s: Column, keywords) -> Column:
    tokens = F.split(s, "_")
    test = None
    for kw in keywords:
        hit = s.contains(kw) if "_" in kw else F.array_contains(tokens, kw)
        test = hit if test is None else test | hit
    return test


def detect_column_roles(records: DataFrame) -> DataFrame:
    """Each file's date, service and total column by header name (trimmed header text, or null).

    Exact names win ('Data' in any case, 'Serviço', 'Custos totais($)'); else
    the first header whose slug matches a role keyword.
    """
    cols = headers(records).select("path", F.posexplode("headers").alias("pos", "raw"))
    h = F.trim(F.col("raw"))
    s = slug(h)
    flagged = cols.select(
        "path", "pos", h.alias("h"),
        (F.lower(h) == EXACT_DATE).alias("x_date"), (h == EXACT_SERVICE).alias("x_service"),
        (h == EXACT_TOTAL).alias("x_total"),
        _keyword_test(s, DATE_KEYWORDS).alias("k_date"), _keyword_test(s, SERVICE_KEYWORDS).alias("k_service"),
        _keyword_test(s, TOTAL_KEYWORDS).alias("k_total"))

    def first(flag: str) -> Column:
        return F.min_by("h", F.when(F.col(flag), F.col("pos")))

    return flagged.groupBy("path").agg(
        F.coalesce(first("x_date"), first("k_date")).alias("date_column"),
        F.coalesce(first("x_service"), first("k_service")).alias("service_column"),
        F.coalesce(first("x_total"), first("k_total")).alias("total_column"))


def infer_date_column(records: DataFrame, only_paths: DataFrame | None = None) -> DataFrame:
    """The first non-numeric column whose cells are dates in at least 60% of the data records.

    Per (file, column) the date and non-numeric cells are counted by one
    aggregation over exploded cells; map-side partial aggregation keeps a
    very large file from becoming one hot task.
    """
    data = data_records(records)
    heads = headers(records)
    if only_paths is not None:
        data = data.join(only_paths, "path", "left_semi")
        heads = heads.join(only_paths, "path", "left_semi")
    n = data.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    cells = data.select("path", F.posexplode("cells").alias("pos", "cell"))
    c = F.trim(F.col("cell"))
    stats = cells.groupBy("path", "pos").agg(
        F.count_if(is_date_text(c)).alias("dates"),
        F.count_if((c != "") & ~c.rlike(PLAIN_DECIMAL)).alias("non_numeric"))
    cols = heads.select("path", F.posexplode("headers").alias("pos", "raw"))
    joined = cols.join(n, "path").join(stats, ["path", "pos"], "left")
    need = F.greatest(F.lit(1), F.floor(F.col("n") * 0.6))
    ok = (F.coalesce(F.col("non_numeric"), F.lit(0)) > 0) & (F.coalesce(F.col("dates"), F.lit(0)) >= need)
    return joined.groupBy("path").agg(F.min_by(F.trim(F.col("raw")), F.when(ok, F.col("pos"))).alias("date_column"))


def _position(arr: Column, name: str) -> Column:
    """1-based index of ``name`` in a header array (exact case first, else case-insensitive); null if absent."""
    exact = F.array_position(_trimmed(arr), F.lit(name))
    loose = F.array_position(_lowered(arr), F.lit(name.lower()))
    return F.when(exact > 0, exact).when(loose > 0, loose).cast("int")


def _cell(pos: Column) -> Column:
    return F.when(pos.isNotNull() & (pos <= F.size("cells")), F.element_at(F.col("cells"), pos))


def named_cell(position: Column) -> Column:
    """The trimmed text of a cell; null where it is blank, missing, or the export has no such column."""
    return F.nullif(F.trim(_cell(position)), F.lit(""))


def _number(text: Column) -> Column:
    """A decimal amount, 0 when empty or unreadable."""
    return F.coalesce(F.trim(text).try_cast(MONEY), F.lit(0).cast(MONEY))


def plain_number(text: Column) -> Column:
    """A plain decimal ('.' point, no grouping) as an amount; anything else 0."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def _service(text: Column, default: str) -> Column:
    return F.when(text.isNull() | (F.trim(text) == ""), F.lit(default)).otherwise(text)


def file_layouts(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: provider, header positions and roles, and the layout it is read as.

    ``layout`` is 'OCI', 'AWS', 'LONG', 'WIDE' or null (no usable layout).
    ``aliased`` marks long tables whose columns were found only by an alias of
    their names; reading those as wide tables would turn account ids into costs.
    """
    providers = detect_providers(landed, records)
    roles = detect_column_roles(records)
    per = headers(records).join(providers, "path").join(roles, "path", "left")
    hs = F.col("headers")
    per = per.select(
        "path", "headers", "provider", "date_column", "service_column", "total_column",
        _position(hs, "lineItem/intervalUsageStart").alias("oci_start"),
        _position(hs, "product/service").alias("oci_service"),
        _position(hs, "usage/consumedQuantity").alias("oci_quantity"),
        _position(hs, "usage/consumedQuantityUnits").alias("oci_units"),
        _position(hs, "usage/consumedQuantityMeasure").alias("oci_measure"),
        _position(hs, "Start").alias("aws_start"), _position(hs, "Service").alias("aws_service"),
        _position(hs, "Amount").alias("aws_amount"), _position(hs, "cost/myCost").alias("oci_cost"),
        _position(hs, "cost/currencyCode").alias("oci_currency"), _position(hs, "product/region").alias("oci_region"),
        F.size(hs).alias("n_columns"), canonical_positions(hs).alias("named"))
    is_oci = (F.col("provider") == "OCI") & F.col("oci_start").isNotNull() & F.col("oci_service").isNotNull()
    is_aws = (~is_oci & (F.col("provider") == "AWS") & F.col("aws_start").isNotNull()
              & F.col("aws_service").isNotNull() & F.col("aws_amount").isNotNull())
    per = per.withColumn("layout", F.when(is_oci, F.lit("OCI")).when(is_aws, F.lit("AWS")))
    # Files without a date keyword get their date column from the values.
    pending = per.where(F.col("layout").isNull() & F.col("date_column").isNull()).select("path")
    inferred = infer_date_column(records, pending).withColumnRenamed("date_column", "inferred_date")
    per = per.join(inferred, "path", "left").withColumn(
        "date_used", F.coalesce(F.col("date_column"), F.col("inferred_date")))
    trimmed = _trimmed(hs)
    per = per.withColumn("date_pos", F.when(F.col("date_used").isNotNull(),
                                            F.array_position(trimmed, F.col("date_used")).cast("int")))
    per = per.withColumn("service_pos", F.when(F.col("service_column").isNotNull(),
                                               F.array_position(trimmed, F.col("service_column")).cast("int")))
    per = per.withColumn("total_pos", F.when(F.col("total_column").isNotNull(),
                                             F.array_position(trimmed, F.col("total_column")).cast("int")))
    is_long = (F.col("service_pos").isNotNull() & F.col("total_pos").isNotNull() & F.col("date_pos").isNotNull()
               & (F.col("date_pos") != F.col("service_pos")))
    other = F.size(hs) - 1 - F.when(F.col("total_pos").isNotNull() & (F.col("total_pos") != F.col("date_pos")),
                                     1).otherwise(0)
    is_wide = F.col("date_pos").isNotNull() & (other >= 1)
    by_alias = F.col("layout").isNull() & ~F.coalesce(is_long, F.lit(False)) & has_cost_columns(F.col("named"))
    per = per.withColumn("aliased", by_alias).withColumn(
        "layout", F.when(F.col("layout").isNotNull(), F.col("layout"))
        .when(is_long | F.col("aliased"), F.lit("LONG")).when(is_wide, F.lit("WIDE")))
    return per.withColumns({pos: F.when(F.col("aliased"), F.col("named")[column]).otherwise(F.col(pos)) for pos, column in
                            (("date_pos", "usage_date"), ("service_pos", "service_name"), ("total_pos", "cost_amount"))})


def _layout_records(landed: DataFrame, records: DataFrame, layout: str, layouts: DataFrame | None = None):
    """Data records of the files read as ``layout``, with their file's positions and their own DETAILS cells."""
    per = file_layouts(landed, records) if layouts is None else layouts
    chosen = per.where(F.col("layout") == layout).drop("headers")
    return data_records(records).join(chosen, "path").withColumns(
        {column: named_cell(F.col("named")[column]) for column in DETAILS})


def converted_quantity(quantity: Column, units: Column, measure: Column) -> Column:
    """OCI consumed quantity in readable units: ms to hours, GB-ms to GB-months, bytes to GiB."""
    u, m = F.upper(units), F.upper(measure)
    gb_ms = F.coalesce(u.contains("GB_MS"), F.lit(False)) | F.coalesce(m.contains("GB_MS"), F.lit(False))
    ms = F.coalesce(F.array_contains(F.split(u, "_"), "MS"), F.lit(False))
    time_factor = F.when(gb_ms, F.lit(GB_MS_PER_GB_MONTH)).when(ms, F.lit(MS_PER_HOUR)).otherwise(F.lit(1.0))
    byte_factor = F.when(F.coalesce(u.contains("BYTE"), F.lit(False)), F.lit(BYTES_PER_GIB)).otherwise(F.lit(1.0))
    return quantity / time_factor / byte_factor


def finite_number(text: Column) -> Column:
    """Text as a double; null when empty, unreadable, infinite or NaN."""
    q = F.trim(text).try_cast("double")
    return F.when(F.isnan(q) | (F.abs(q) == float("inf")), F.lit(None).cast("double")).otherwise(q)


def record_date(layout: str) -> Column:
    """The date of a data record of a file read as ``layout``, or null."""
    if layout == "OCI":
        return parse_date_text(F.substring(_cell(F.col("oci_start")), 1, 10), (ISO_DAY,))
    if layout == "AWS":
        return parse_date_text(_cell(F.col("aws_start")), (ISO_DAY,))
    text = F.trim(_cell(F.col("date_pos")))
    if layout == "WIDE":
        return parse_date_text(text, (ISO_DAY, DAY_FIRST))
    strict_day = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd", None)
    return F.when(F.col("aliased"), parse_date_text(text, ALIASED_DATES)).otherwise(
        parse_date_text(text, (strict_day, DAY_FIRST, ISO_MONTH, MONTH_YEAR)))


def convert_usage_units(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every data record of OCI files with its quantity, units, measure and converted quantity."""
    rows = _layout_records(landed, records, "OCI", layouts)
    q = finite_number(_cell(F.col("oci_quantity")))
    units, measure = _cell(F.col("oci_units")), _cell(F.col("oci_measure"))
    return rows.select("path", "record_no", q.alias("quantity"), units.alias("units"), measure.alias("measure"),
                       converted_quantity(q, units, measure).alias("converted"))


def normalize_oci(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """OCI usage records as (day, service, converted consumed quantity). The amount is usage, not money."""
    rows = _layout_records(landed, records, "OCI", layouts)
    q = finite_number(_cell(F.col("oci_quantity")))
    amount = F.coalesce(converted_quantity(q, _cell(F.col("oci_units")), _cell(F.col("oci_measure"))), F.lit(0.0))
    return rows.select(
        "path", "record_no", record_date("OCI").alias("usage_date"),
        _service(_cell(F.col("oci_service")), MISSING_SERVICE).alias("service_name"), amount.alias("cost_amount"), *keep)


def normalize_aws(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """AWS cost-explorer records as (date, service, amount); End and Unit are ignored."""
    rows = _layout_records(landed, records, "AWS", layouts)
    return rows.select(
        "path", "record_no", record_date("AWS").alias("usage_date"),
        _service(_cell(F.col("aws_service")), MISSING_SERVICE).alias("service_name"),
        _number(_cell(F.col("aws_amount"))).alias("cost_amount"), *keep)


def normalize_generic(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Long generic records as (date, service, amount); unreadable amounts are 0, zeros and credits kept.

    Exports with aliased headers are long tables too; their dates may put the month first.
    """
    rows = _layout_records(landed, records, "LONG", layouts)
    return rows.select(
        "path", "record_no", record_date("LONG").alias("usage_date"),
        _service(_cell(F.col("service_pos")), UNKNOWN_SERVICE).alias("service_name"),
        plain_number(_cell(F.col("total_pos"))).alias("cost_amount"), *keep)


def wide_to_long(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Wide records melted to one row per (record, service column) with a positive amount on a dated record.

    The supplied total column is dropped unchecked; every other column but
    the date is a service named by its trimmed header.
    """
    rows = _layout_records(landed, records, "WIDE", layouts)
    dated = rows.withColumn("usage_date", record_date("WIDE")).where(
        F.col("usage_date").isNotNull())
    cells = dated.select("path", "record_no", "usage_date", "date_pos", "total_pos", *keep,
                         F.posexplode("cells").alias("i", "cell"))
    pos = F.col("i") + 1
    is_service = (pos != F.col("date_pos")) & (F.col("total_pos").isNull() | (pos != F.col("total_pos")))
    melted = cells.where(is_service).select("path", "record_no", "usage_date", pos.alias("pos"),
                                      _number(F.col("cell")).alias("cost_amount"), *keep).where(F.col("cost_amount") > 0)
    names = headers(records).select("path", F.posexplode("headers").alias("i", "h")).select(
        "path", (F.col("i") + 1).alias("pos"), F.trim(F.col("h")).alias("service_name"))
    return melted.join(names, ["path", "pos"]).select("path", "record_no", "usage_date", "service_name",
                                                      "cost_amount", *keep)


def normalize_auto(landed: DataFrame, records: DataFrame, layouts: DataFrame | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cost rows of every landed file by whichever layout it is read as, with that layout and provider.

    Columns: path, record_no, usage_date, service_name, cost_amount
    (DECIMAL(28,10)), layout, provider, quantity and ``keep`` (any of DETAILS).
    ``quantity`` is the unrounded usage that OCI files give instead of money.
    Files without a usable layout give no rows.
    """
    per = file_layouts(landed, records) if layouts is None else layouts
    keep = ("layout", "provider", *keep)
    rows = normalize_oci(landed, records, per, keep).withColumn("quantity", F.col("cost_amount")).withColumn(
        "cost_amount", F.col("cost_amount").cast(MONEY))
    for normalize in (normalize_aws, normalize_generic, wide_to_long):
        rows = rows.unionByName(normalize(landed, records, per, keep), allowMissingColumns=True)
    return rows
