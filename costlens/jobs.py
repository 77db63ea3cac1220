"""Ready-made jobs: each reads the billing tables from a folder and returns one report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``cost_lines``, ``landed_files``, ``import_manifest``,
``legacy_costs`` and ``cost_questions``. Jobs with parameters use the
defaults of the operator they call; call the operators directly to change
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.operators import aggregates as agg
from costlens.operators import anomalies as anom
from costlens.operators import billing_history, commitments
from costlens.operators import filters as flt
from costlens.operators import forecast as fc
from costlens.operators import insights as ins
from costlens.operators import questions as qs
from costlens.operators import ranking as rk
from costlens.operators import recommend as rec
from costlens.operators import tags
from costlens.operators import trends as tr
from costlens.operators.canonical import categorize_services, normalize_cost_lines, read_canonical, write_canonical
from costlens.operators.reshape import long_to_wide
from costlens.plans import ingest, migrate, reports
from costlens.session import checkpointed, fresh_dir, read_table
from costlens.sources import aliased, landing, layouts, legacy, oci_prices, store
from costlens.sources import import_losses as losses
from costlens.streaming.landing import landing_results, start_landing_import
from costlens.streaming.monthly_totals import read_monthly_totals, start_monthly_totals

ACCOUNT = ["account_scope"]


def _table_glob(tables_dir: str, name: str) -> str:
    """A stream source path for one table: a pattern matching ``<name>.parquet``, file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_lines")


def canonical_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of ``cost_lines``, normalized on the fly (one projection over the scan)."""
    return normalize_cost_lines(cost_lines(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily (provider, category, service) sums, materialized once for reports built of many parts.

    Those reports only sum costs, so they give the same figures over these
    sums as over the raw lines, which are then scanned once instead of once
    per part.
    """
    return reports.daily_grain(canonical_costs(spark, tables_dir))


def store_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the canonical table partitioned by month below the shared folder, and read it back."""
    path = fresh_dir(spark, "canonical")
    write_canonical(canonical_costs(spark, tables_dir), path)
    return read_canonical(spark, path)


# ----------------------------------------------------------------- filters

def filter_month_year(spark, tables_dir, month: int | None = None, year: int | None = None) -> DataFrame:
    rows = flt.filter_month_year(canonical_costs(spark, tables_dir), month, year)
    return rows.select("line_id", "usage_date", "cloud_provider", "account_scope", "service_name", "cost_amount")


def filter_trailing_months(spark, tables_dir, n: int = 3) -> DataFrame:
    rows = flt.filter_trailing_months(canonical_costs(spark, tables_dir), n)
    return rows.select("line_id", "usage_date", "cloud_provider", "account_scope", "service_name", "cost_amount")


def filter_period(spark, tables_dir, start=None, end=None) -> DataFrame:
    rows = flt.filter_period(canonical_costs(spark, tables_dir), start, end)
    return rows.select("line_id", "usage_date", "month", "cloud_provider", "account_scope", "service_name",
                       "service_category", "cost_amount", "currency", "region")


def filter_services(spark, tables_dir, services=()) -> DataFrame:
    rows = flt.filter_services(canonical_costs(spark, tables_dir), list(services))
    return rows.select("line_id", "usage_date", "cloud_provider", "account_scope", "service_name", "cost_amount")


def cost_details(spark, tables_dir, services=None, categories=None, accounts=None,
                 regions=None) -> DataFrame:
    return flt.cost_details(canonical_costs(spark, tables_dir), services, categories, accounts, regions)


def date_bounds(spark, tables_dir, req_start=None, req_end=None) -> DataFrame:
    return flt.date_bounds(canonical_costs(spark, tables_dir), req_start, req_end)


def date_window(spark, tables_dir, period_key: str = "3m", custom_range=None) -> DataFrame:
    return flt.date_window(canonical_costs(spark, tables_dir), period_key, custom_range)


def filter_cloud_window(spark, tables_dir, provider=None, period_key: str = "3m") -> DataFrame:
    rows = flt.filter_cloud_window(canonical_costs(spark, tables_dir), provider, period_key)
    return rows.select("line_id", "usage_date", "month", "cloud_provider", "account_scope", "service_name",
                       "service_category", "cost_amount")


# ----------------------------------------------------------------- canonical table

def normalize_cost_lines_job(spark, tables_dir) -> DataFrame:
    """Canonical rows written partitioned by month, then read back from the stored table."""
    return store_canonical(spark, tables_dir)


def categorize_services_job(spark, tables_dir) -> DataFrame:
    return categorize_services(canonical_costs(spark, tables_dir))


# ----------------------------------------------------------------- aggregates

def daily_totals(spark, tables_dir) -> DataFrame:
    return agg.daily_totals(canonical_costs(spark, tables_dir))


def service_totals(spark, tables_dir) -> DataFrame:
    return agg.service_totals(canonical_costs(spark, tables_dir))


def overall_metrics(spark, tables_dir) -> DataFrame:
    return agg.overall_metrics(canonical_costs(spark, tables_dir))


def service_shares(spark, tables_dir, services=None) -> DataFrame:
    return agg.service_shares(canonical_costs(spark, tables_dir), services)


def monthly_evolution(spark, tables_dir, services=None) -> DataFrame:
    return agg.monthly_evolution(canonical_costs(spark, tables_dir), services)


def service_stats(spark, tables_dir, services=None) -> DataFrame:
    return agg.service_stats(canonical_costs(spark, tables_dir), services)


def statistics_table(spark, tables_dir, services=None) -> DataFrame:
    return agg.statistics_table(canonical_costs(spark, tables_dir), services)


def highlights(spark, tables_dir, services=None) -> DataFrame:
    return agg.highlights(_daily(spark, tables_dir), services)


def kpi_summary(spark, tables_dir, services=None) -> DataFrame:
    return agg.kpi_summary(_daily(spark, tables_dir), services)


def monthly_totals(spark, tables_dir) -> DataFrame:
    return agg.monthly_totals(canonical_costs(spark, tables_dir))


def monthly_totals_by_account(spark, tables_dir) -> DataFrame:
    return agg.monthly_totals(canonical_costs(spark, tables_dir), ACCOUNT)


def cost_by_currency(spark, tables_dir) -> DataFrame:
    return agg.cost_by_currency(canonical_costs(spark, tables_dir))


def monthly_trend(spark, tables_dir) -> DataFrame:
    return agg.monthly_trend(canonical_costs(spark, tables_dir))


def monthly_stacked(spark, tables_dir, stack_by: str = "cloud") -> DataFrame:
    return agg.monthly_stacked(canonical_costs(spark, tables_dir), stack_by)


def cloud_share(spark, tables_dir) -> DataFrame:
    return agg.cloud_share(canonical_costs(spark, tables_dir))


def category_cloud_matrix(spark, tables_dir) -> DataFrame:
    return agg.category_cloud_matrix(canonical_costs(spark, tables_dir))


def category_summary(spark, tables_dir) -> DataFrame:
    return agg.category_summary(canonical_costs(spark, tables_dir))


def service_monthly_series(spark, tables_dir, service: str | None = None) -> DataFrame:
    return agg.service_monthly_series(canonical_costs(spark, tables_dir), service)


def dimension_values(spark, tables_dir) -> DataFrame:
    return agg.dimension_values(canonical_costs(spark, tables_dir))


def period_total(spark, tables_dir, month: int | None = None, year: int | None = None) -> DataFrame:
    return agg.period_total(canonical_costs(spark, tables_dir), month, year)


def period_summary(spark, tables_dir, month: int | None = None, year: int | None = None) -> DataFrame:
    return agg.period_summary(canonical_costs(spark, tables_dir), month, year)


def long_to_wide_job(spark, tables_dir) -> DataFrame:
    return long_to_wide(canonical_costs(spark, tables_dir))


# ----------------------------------------------------------------- trends

def period_kpis(spark, tables_dir, start=None, end=None, period_days=None) -> DataFrame:
    return tr.period_kpis(canonical_costs(spark, tables_dir), start, end, period_days)


def period_kpis_by_account(spark, tables_dir) -> DataFrame:
    return tr.period_kpis_by_key(canonical_costs(spark, tables_dir), ACCOUNT)


def mom_change(spark, tables_dir) -> DataFrame:
    return tr.mom_change(canonical_costs(spark, tables_dir))


def moving_average_forecast(spark, tables_dir) -> DataFrame:
    return tr.moving_average_forecast(canonical_costs(spark, tables_dir))


# ----------------------------------------------------------------- forecasts

def forecast_history(spark, tables_dir) -> DataFrame:
    return fc.forecast_history(canonical_costs(spark, tables_dir))


def history_stats(spark, tables_dir) -> DataFrame:
    return fc.history_stats(canonical_costs(spark, tables_dir))


def linear_forecast(spark, tables_dir, horizon: int = 6) -> DataFrame:
    return fc.linear_forecast(canonical_costs(spark, tables_dir), horizon)


def forecast_summary(spark, tables_dir, horizon: int = 6) -> DataFrame:
    return fc.forecast_summary(canonical_costs(spark, tables_dir), horizon)


def forecast_by_account(spark, tables_dir, horizon: int = 6) -> DataFrame:
    return fc.linear_forecast(canonical_costs(spark, tables_dir), horizon, ACCOUNT)


# ----------------------------------------------------------------- rankings

def service_ranking(spark, tables_dir, top_n: int = 10, services=None) -> DataFrame:
    return rk.service_ranking(canonical_costs(spark, tables_dir), top_n, services)


def top_services(spark, tables_dir, n: int = 10) -> DataFrame:
    return rk.top_services(canonical_costs(spark, tables_dir), n)


def top_services_recent(spark, tables_dir) -> DataFrame:
    return rk.top_services_recent(canonical_costs(spark, tables_dir))


def cost_hierarchy(spark, tables_dir, top_k: int = 30) -> DataFrame:
    return rk.cost_hierarchy(canonical_costs(spark, tables_dir), top_k)


def cost_hierarchy_subtotals(spark, tables_dir, top_k: int = 30) -> DataFrame:
    return rk.cost_hierarchy_subtotals(canonical_costs(spark, tables_dir), top_k)


def shares_with_others(spark, tables_dir) -> DataFrame:
    return rk.shares_with_others(canonical_costs(spark, tables_dir))


def monthly_top_with_others(spark, tables_dir) -> DataFrame:
    return rk.monthly_top_with_others(canonical_costs(spark, tables_dir))


def most_expensive_services(spark, tables_dir, trailing_months: int | None = None, month=None, year=None) -> DataFrame:
    return rk.most_expensive_services(canonical_costs(spark, tables_dir), trailing_months, month, year)


def most_frequent_services(spark, tables_dir, month: int | None = None, year: int | None = None) -> DataFrame:
    return rk.most_frequent_services(canonical_costs(spark, tables_dir), month, year)


# ----------------------------------------------------------------- anomalies

def mom_anomalies(spark, tables_dir) -> DataFrame:
    return anom.mom_anomalies(canonical_costs(spark, tables_dir))


def mom_anomalies_by_account(spark, tables_dir) -> DataFrame:
    return anom.mom_anomalies(canonical_costs(spark, tables_dir), keys=ACCOUNT)


def zscore_anomalies(spark, tables_dir, threshold: float = 3.0) -> DataFrame:
    return anom.zscore_anomalies(canonical_costs(spark, tables_dir), threshold).drop("mean")


def total_zscore_anomalies(spark, tables_dir, threshold: float = 3.0) -> DataFrame:
    return anom.total_zscore_anomalies(canonical_costs(spark, tables_dir), threshold)


def explain_anomalies(spark, tables_dir, threshold: float = 3.0) -> DataFrame:
    return anom.explain_anomalies(canonical_costs(spark, tables_dir), threshold)


def isolation_forest_anomalies(spark, tables_dir) -> DataFrame:
    return anom.isolation_forest_anomalies(canonical_costs(spark, tables_dir))


# ----------------------------------------------------------------- rules, insights, questions

def recommendations(spark, tables_dir) -> DataFrame:
    return rec.recommendations(canonical_costs(spark, tables_dir))


def recommendations_by_account(spark, tables_dir) -> DataFrame:
    return rec.recommendations(canonical_costs(spark, tables_dir), keys=ACCOUNT)


def cost_insights(spark, tables_dir) -> DataFrame:
    return ins.cost_insights(_daily(spark, tables_dir))


def executive_summary(spark, tables_dir) -> DataFrame:
    return ins.executive_summary(_daily(spark, tables_dir))


def dataset_profile(spark, tables_dir) -> DataFrame:
    lines = cost_lines(spark, tables_dir)
    return ins.dataset_profile(lines, normalize_cost_lines(lines))


def classify_questions(spark, tables_dir) -> DataFrame:
    return qs.classify_questions(read_table(spark, tables_dir, "cost_questions"))


def answer_questions(spark, tables_dir) -> DataFrame:
    return qs.answer_questions(read_table(spark, tables_dir, "cost_questions"), canonical_costs(spark, tables_dir))


# ----------------------------------------------------------------- landed exports

def landed_files(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _landed_records(spark, tables_dir):
    """Landed files and their parsed records; the records are materialized once, as every layout step reads them."""
    landed = landed_files(spark, tables_dir)
    return landed, checkpointed(landing.read_billing_csv(landed))


def file_fingerprints(spark, tables_dir) -> DataFrame:
    return landing.file_fingerprints(landed_files(spark, tables_dir))


def new_files(spark, tables_dir) -> DataFrame:
    return landing.new_files(landed_files(spark, tables_dir), read_table(spark, tables_dir, "import_manifest"))


def read_billing_csv(spark, tables_dir) -> DataFrame:
    return landing.read_billing_csv(landed_files(spark, tables_dir))


def detect_providers(spark, tables_dir) -> DataFrame:
    return layouts.detect_providers(*_landed_records(spark, tables_dir))


def detect_column_roles(spark, tables_dir) -> DataFrame:
    return layouts.detect_column_roles(_landed_records(spark, tables_dir)[1])


def infer_date_column(spark, tables_dir) -> DataFrame:
    return layouts.infer_date_column(_landed_records(spark, tables_dir)[1])


def convert_usage_units(spark, tables_dir) -> DataFrame:
    return layouts.convert_usage_units(*_landed_records(spark, tables_dir))


def normalize_oci(spark, tables_dir) -> DataFrame:
    return layouts.normalize_oci(*_landed_records(spark, tables_dir))


def normalize_aws(spark, tables_dir) -> DataFrame:
    return layouts.normalize_aws(*_landed_records(spark, tables_dir))


def normalize_generic(spark, tables_dir) -> DataFrame:
    return layouts.normalize_generic(*_landed_records(spark, tables_dir))


def normalize_aliased_exports(spark, tables_dir) -> DataFrame:
    """Exports with provider-specific headers as canonical rows that keep account, region, currency and tags."""
    landed, records = _landed_records(spark, tables_dir)
    return aliased.normalize_aliased(records, layouts.detect_providers(landed, records))


def latest_cost_lines(spark, tables_dir) -> DataFrame:
    return billing_history.latest_cost_lines(read_table(spark, tables_dir, "cost_lines"))


def monthly_costs_usd(spark, tables_dir) -> DataFrame:
    return billing_history.monthly_costs_usd(canonical_costs(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"))


def import_history(spark, tables_dir) -> DataFrame:
    return billing_history.import_history(read_table(spark, tables_dir, "import_log"), landed_files(spark, tables_dir))


def imported_costs_report(spark, tables_dir) -> DataFrame:
    """Import the landed exports, then report on them and on all earlier imports together."""
    path = _seeded_store(spark, tables_dir)
    ingest.import_batch(spark, landed_files(spark, tables_dir), path)
    return billing_history.imported_costs_report(
        store.registered_costs(spark, path, read_table(spark, tables_dir, "legacy_costs")))


def bill_restatements(spark, tables_dir) -> DataFrame:
    return billing_history.bill_restatements(cost_lines(spark, tables_dir))


def commitment_plan(spark, tables_dir, discount: float = 20, days: int = 365) -> DataFrame:
    return commitments.commitment_plan(canonical_costs(spark, tables_dir), discount, days)


def cost_drivers(spark, tables_dir) -> DataFrame:
    return tr.cost_drivers(canonical_costs(spark, tables_dir))


def forecast_backtest(spark, tables_dir, horizon: int = 6) -> DataFrame:
    return fc.forecast_backtest(canonical_costs(spark, tables_dir), horizon, ACCOUNT)


def import_losses(spark, tables_dir) -> DataFrame:
    """What every landed export loses on import; faulty records are written to a quarantine table below the shared folder."""
    return losses.import_losses(*_landed_records(spark, tables_dir), fresh_dir(spark, "faulty-records"))


def oci_unit_prices(spark, tables_dir) -> DataFrame:
    return oci_prices.oci_unit_prices(*_landed_records(spark, tables_dir))


def migrate_legacy_costs(spark, tables_dir) -> DataFrame:
    """Move the old wide table into a new store seeded with the import manifest."""
    return migrate.migrate_legacy_costs(spark, read_table(spark, tables_dir, "legacy_costs"), _seeded_store(spark, tables_dir),
                                        fresh_dir(spark, "unregistered-imports"))


def costs_by_tag(spark, tables_dir, tag_key: str = "team") -> DataFrame:
    return tags.costs_by_tag(canonical_costs(spark, tables_dir), tag_key)


def wide_to_long(spark, tables_dir) -> DataFrame:
    return layouts.wide_to_long(*_landed_records(spark, tables_dir))


def _seeded_store(spark, tables_dir) -> str:
    """A new store below the shared folder, seeded with the imports made before."""
    path = fresh_dir(spark, "store")
    store.seed_manifest(read_table(spark, tables_dir, "import_manifest"), path)
    return path


def import_files(spark, tables_dir) -> DataFrame:
    """Import every landed export into a new store seeded with the import manifest."""
    path = _seeded_store(spark, tables_dir)
    return ingest.import_files(spark, landed_files(spark, tables_dir), path)


def import_landing_stream(spark, tables_dir) -> DataFrame:
    """Run the landing import as a stream until the landed files are processed; return every landing's status."""
    path = _seeded_store(spark, tables_dir)
    landed = landed_files(spark, tables_dir)
    query = start_landing_import(spark, _table_glob(tables_dir, "landed_files"), landed.schema, path,
                                 f"{path}/_stream_checkpoint")
    query.awaitTermination()
    return landing_results(spark, path)


def list_imports(spark, tables_dir, provider: str | None = None) -> DataFrame:
    return store.list_imports(read_table(spark, tables_dir, "import_manifest"), provider)


def read_costs(spark, tables_dir, import_id: int | None = None) -> DataFrame:
    """Import the landed exports into a new store, then read the stored rows back with their file names."""
    path = _seeded_store(spark, tables_dir)
    ingest.import_batch(spark, landed_files(spark, tables_dir), path)
    return store.read_costs(spark, path, import_id)


def read_legacy_costs(spark, tables_dir) -> DataFrame:
    return legacy.read_legacy_costs(read_table(spark, tables_dir, "legacy_costs"))


# ----------------------------------------------------------------- streams and pages

def monthly_totals_stream(spark, tables_dir) -> DataFrame:
    """Run the monthly-totals stream over the billing lines until caught up; return the published totals."""
    out = fresh_dir(spark, "monthly-totals")
    lines = cost_lines(spark, tables_dir)
    query = start_monthly_totals(spark, _table_glob(tables_dir, "cost_lines"), lines.schema,
                                 f"{out}/result", f"{out}/_checkpoint")
    query.awaitTermination()
    return read_monthly_totals(spark, f"{out}/result")


def multicloud_report(spark, tables_dir, provider: str | None = None, period_key: str = "3m") -> DataFrame:
    return reports.multicloud_report(canonical_costs(spark, tables_dir), provider, period_key)


def dataset_report(spark, tables_dir, source_file: str | None = None) -> DataFrame:
    return reports.dataset_report(canonical_costs(spark, tables_dir), source_file)
