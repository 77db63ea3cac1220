"""The canonical cost table that every report reads.

Raw billing lines arrive with providers in mixed case, blank accounts, null
services and null amounts. ``normalize_cost_lines`` turns them into one fixed
schema with a single projection: no shuffle, no Python, and Catalyst prunes
whatever columns a report does not read (``tags`` can be kilobytes a row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, LongType, StructField, StructType

from costlens.functions import MONEY, month_label, service_category
from costlens.labels import DEFAULT_CURRENCY, MISSING_SERVICE, NO_DATE, UNKNOWN_PROVIDER

CANONICAL_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("usage_date", DateType()),
    StructField("month", StringType()),
    StructField("cloud_provider", StringType()),
    StructField("account_scope", StringType()),
    StructField("account_name", StringType()),
    StructField("service_name", StringType()),
    StructField("service_category", StringType()),
    StructField("cost_amount", MONEY),
    StructField("currency", StringType()),
    StructField("region", StringType()),
    StructField("tags", StringType()),
])


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def canonical_provider(col: Column) -> Column:
    """Provider trimmed and upper-cased; null or blank becomes UNKNOWN."""
    return F.when(_blank(col), F.lit(UNKNOWN_PROVIDER)).otherwise(F.upper(F.trim(col)))


def normalize_cost_lines(lines: DataFrame) -> DataFrame:
    """Canonical rows: one per billing line, repeats kept.

    * ``month`` is 'yyyy-MM' of the usage date, or 'Sem data' when undated;
    * ``account_scope`` is the account id, or the export file when it is blank;
    * ``service_name`` is kept byte for byte, null becoming a fixed label;
    * ``cost_amount`` null becomes 0 and ``currency`` null becomes USD,
      without conversion.
    """
    return lines.select(
        F.col("line_id").cast("long").alias("line_id"),
        F.col("source_file"),
        F.col("usage_date").cast("date").alias("usage_date"),
        month_label(F.col("usage_date")).alias("month"),
        canonical_provider(F.col("cloud_provider")).alias("cloud_provider"),
        F.when(_blank(F.col("account_id")), F.col("source_file")).otherwise(F.col("account_id")).alias("account_scope"),
        F.col("account_name"),
        F.coalesce(F.col("service_name"), F.lit(MISSING_SERVICE)).alias("service_name"),
        service_category(F.coalesce(F.col("service_name"), F.lit(MISSING_SERVICE))).alias("service_category"),
        F.coalesce(F.col("cost_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("cost_amount"),
        F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        F.col("region"),
        F.col("tags"),
    )


def categorize_services(costs: DataFrame) -> DataFrame:
    """One row per distinct canonical service name with its category."""
    return costs.select("service_name").distinct().select(
        "service_name", service_category(F.col("service_name")).alias("service_category"))


def write_canonical(costs: DataFrame, path: str) -> None:
    """Store canonical rows as Parquet partitioned by month.

    Month partitions let date filters prune whole folders; a report over the
    last quarter reads three partitions of a multi-year table. Rows are first
    rebalanced by month: each task writes one month folder instead of a small
    file in every month, and adaptive execution splits a heavy month over
    several tasks and merges light ones, with no sampling pass over the
    input. Within a task rows are sorted by date, so Parquet min/max
    statistics skip row groups for date filters inside a month.
    """
    laid_out = costs.hint("rebalance", "month").sortWithinPartitions("month", "usage_date")
    laid_out.write.mode("overwrite").partitionBy("month").parquet(path)


def read_canonical(spark, path: str) -> DataFrame:
    """Read a stored canonical table back with its fixed schema, columns in canonical order."""
    stored = spark.read.schema(CANONICAL_SCHEMA).parquet(path)
    return stored.select(*[f.name for f in CANONICAL_SCHEMA.fields])


# Column aliases of the canonical table: for each canonical column, the header
# names (trimmed, lower-cased) that may carry it, in priority order after the
# column's own name. The first one present wins; values are never merged
# across aliases.
CANONICAL_ALIASES = {
    "usage_date": ("usage_start_date", "billing_period_start", "data", "start", "lineitem/intervalusagestart",
                   "invoice_date", "competencia", "competência", "month"),
    "account_scope": ("account_id", "aws_account_id", "payeraccountid", "linkedaccountid", "subscription_id",
                      "subscriptionguid", "subscription", "compartment_id", "compartment", "tenancy"),
    "account_name": ("account", "accountdescription", "account friendly name", "subscription_name",
                     "subscriptionfriendlyname", "compartmentname"),
    "service_name": ("service", "serviço", "product/service", "productname", "produto", "produto_serviço",
                     "lineitem/lineitemdescription"),
    "cost_amount": ("custos totais($)", "amount", "cost", "costusd", "unblendedcost", "netamount", "usage_cost",
                    "valor"),
    "currency": ("currencycode", "currency_code", "billing_currency_code"),
    "region": ("awsregion", "product/region", "resource_location", "localizacao"),
    "tags": ("resource_tags", "lineitem/usagetype", "lineitem/usageaccounttags"),
}

# Account scope label used when a table has no account column, by provider.
DEFAULT_SCOPES = {"AWS": "aws_account", "OCI": "oci_compartment", "AZURE": "azure_subscription"}
MULTICLOUD_SCOPE = "multicloud_scope"


def _pick(columns: dict[str, str], canonical: str, aliases=CANONICAL_ALIASES) -> str | None:
    for name in (canonical, *aliases.get(canonical, ())):
        if name in columns:
            return columns[name]
    return None


def lenient_date(col: Column) -> Column:
    """A date from a date, timestamp or text cell written in any common export layout; null otherwise."""
    from costlens.functions.dates import DAY_FIRST, ISO_DAY, ISO_MONTH, MONTH_FIRST, MONTH_YEAR, parse_date_text
    text = col.cast("string")
    return parse_date_text(text, (ISO_DAY, DAY_FIRST, MONTH_FIRST, ISO_MONTH, MONTH_YEAR))


def normalize_costs(df: DataFrame, cloud_provider: str | None = None, aliases=CANONICAL_ALIASES) -> DataFrame:
    """Any cost table to the canonical columns, found by name or alias.

    Headers are compared trimmed and lower-cased. Missing columns get their
    defaults: no date, 'UNKNOWN' provider (or ``cloud_provider``), a
    provider-specific account scope, the missing-service label, amount 0
    (also for unreadable amounts), USD. Zero, negative and undated rows are
    kept. One projection; no shuffle.
    """
    columns: dict[str, str] = {}
    for c in df.columns:
        columns.setdefault(c.strip().lower(), c)

    def col(canonical: str) -> Column | None:
        name = _pick(columns, canonical, aliases)
        return None if name is None else F.col(f"`{name}`")

    provider_col = col("cloud_provider")
    if provider_col is not None:
        provider = canonical_provider(provider_col.cast("string"))
    else:
        given = (cloud_provider or "").strip().upper()
        provider = F.lit(given or UNKNOWN_PROVIDER)
    date_col = col("usage_date")
    usage = F.lit(None).cast("date") if date_col is None else lenient_date(date_col)
    scope_default = (F.when(provider == "AWS", F.lit(DEFAULT_SCOPES["AWS"]))
                     .when(provider == "OCI", F.lit(DEFAULT_SCOPES["OCI"]))
                     .when(provider == "AZURE", F.lit(DEFAULT_SCOPES["AZURE"])).otherwise(F.lit(MULTICLOUD_SCOPE)))
    account = col("account_scope")
    scope = scope_default if account is None else F.coalesce(
        F.when(~_blank(account.cast("string")), account.cast("string")), scope_default)
    service_col = col("service_name")
    service = F.lit(MISSING_SERVICE) if service_col is None else F.coalesce(service_col.cast("string"),
                                                                            F.lit(MISSING_SERVICE))
    amount_col = col("cost_amount")
    amount = F.lit(0).cast(MONEY) if amount_col is None else F.coalesce(
        F.trim(amount_col.cast("string")).try_cast(MONEY), F.lit(0).cast(MONEY))

    def text(canonical: str, default=None) -> Column:
        c = col(canonical)
        value = F.lit(None).cast("string") if c is None else c.cast("string")
        return value if default is None else F.coalesce(value, F.lit(default))

    return df.select(
        usage.alias("usage_date"), month_label(usage).alias("month"), provider.alias("cloud_provider"),
        scope.alias("account_scope"), text("account_name").alias("account_name"), service.alias("service_name"),
        service_category(service).alias("service_category"), amount.alias("cost_amount"),
        text("currency", DEFAULT_CURRENCY).alias("currency"), text("region").alias("region"),
        text("tags").alias("tags"))


def with_month(df: DataFrame, date_col: str = "usage_date") -> DataFrame:
    """Add the 'yyyy-MM' month label (keeping an existing label on undated rows) and a month-start sort key."""
    existing = F.col("month") if "month" in df.columns else F.lit(None).cast("string")
    label = F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), existing, F.lit(NO_DATE))
    return df.withColumn("month", label).withColumn("month_sort", F.trunc(F.col(date_col), "month"))


def order_by_month(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Rows in time order of their month label, undated ('Sem data') last."""
    m = F.col(month_col)
    return df.orderBy((m == F.lit(NO_DATE)).asc(), m.asc())


def union_datasets(frames: dict[str, DataFrame], cloud_provider: str | None = None) -> DataFrame:
    """UNION ALL of several loose cost tables after ``normalize_costs``.

    Each frame is keyed by its file name, which stands in for the account
    where a frame has none. Overlapping files count twice, as they were given.
    """
    out = None
    for name, frame in frames.items():
        rows = normalize_costs(frame, cloud_provider)
        rows = rows.withColumn("account_scope", F.when(F.col("account_scope").isin(
            *DEFAULT_SCOPES.values(), MULTICLOUD_SCOPE), F.lit(name)).otherwise(F.col("account_scope")))
        rows = rows.withColumn("account_name", F.coalesce(F.col("account_name"), F.lit(name)))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no frames to union")
    return out
