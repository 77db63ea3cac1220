"""Whole report pages computed in one job.

A page filters the canonical rows once, aggregates them once to daily
(provider, category, service) sums, and checkpoints that aggregate to the
shared folder: every section then reads that small table instead of the
raw lines, and a lost executor recomputes nothing upstream of it. Sums are
exact, so every section equals the same report run on the raw rows.

Pages are returned in long form: one row per result row of a section, with
the section name, its position in the section and the row as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.session import checkpointed

from costlens.operators import aggregates as agg
from costlens.operators import anomalies as anom
from costlens.operators import forecast as fc
from costlens.operators import insights as ins
from costlens.operators import ranking as rk
from costlens.operators import recommend as rec
from costlens.operators import trends as tr
from costlens.operators.filters import filter_provider, filter_window, latest_date, window_columns
from costlens.operators.positions import rank_small

DAILY_KEYS = ("usage_date", "month", "cloud_provider", "service_category", "service_name")


def daily_grain(costs: DataFrame, keys=DAILY_KEYS) -> DataFrame:
    """Exact sums at daily (provider, category, service) grain, frozen in the shared checkpoint folder."""
    daily = costs.groupBy(*keys).agg(F.sum("cost_amount").cast("decimal(28,10)").alias("cost_amount"))
    return checkpointed(daily)


def _section(name: str, df: DataFrame, order) -> DataFrame:
    cols = [F.col(c) for c in df.columns]
    rows = df.select(F.to_json(F.struct(*cols)).alias("row"), *cols)
    # A section is a report over daily sums: bounded by months and services, numbered in one task.
    numbered = rank_small(rows, order, name="position")
    return numbered.select(F.lit(name).alias("section"), F.col("position").cast("int").alias("position"), "row")


def multicloud_report(costs: DataFrame, provider: str | None = None, period_key: str = "3m",
                      top_n: int = 10, top_k: int = 30) -> DataFrame:
    """Provider filter and date window, then KPIs, trend, stacks, shares, matrix, categories,
    ranking, hierarchy, anomalies and insights, all from one daily aggregate."""
    chosen = filter_provider(costs, provider)
    _, _, window_days = window_columns(latest_date(chosen), period_key)
    daily = daily_grain(filter_window(chosen, period_key))
    sections = [
        # The daily average divides by the window's calendar days, not by the days that have rows.
        _section("kpis", tr.period_kpis(daily, period_days=window_days), [F.lit(1)]),
        _section("monthly_trend", agg.monthly_trend(daily), [F.col("month")]),
        _section("monthly_stacked_category", agg.monthly_stacked(daily, "category"),
                 [F.col("month"), F.col("stack")]),
        _section("monthly_stacked_provider", agg.monthly_stacked(daily, "cloud"), [F.col("month"), F.col("stack")]),
        _section("cloud_share", agg.cloud_share(daily), [F.col("cloud_provider")]),
        _section("category_cloud_matrix", agg.category_cloud_matrix(daily),
                 [F.col("service_category"), F.col("cloud_provider")]),
        _section("category_summary", agg.category_summary(daily), [F.col("cost").desc(), F.col("service_category")]),
        _section("top_services", rk.top_services(daily, top_n), [F.col("rank")]),
        _section("cost_hierarchy", rk.cost_hierarchy(daily, top_k),
                 [F.col("cloud_provider"), F.col("service_category"), F.col("service_name")]),
        _section("mom_anomalies", anom.mom_anomalies(daily),
                 [F.col("month"), F.col("cloud_provider"), F.col("service_name")]),
        _section("insights", ins.cost_insights(daily), [F.col("position")]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def largest_source(costs: DataFrame):
    """The export file holding the most cost rows (ties by name), as a scalar subquery."""
    counts = costs.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by("source_file", F.struct((-F.col("n")).alias("k"), F.col("source_file")))).scalar()


def dataset_report(costs: DataFrame, source_file: str | None = None, top_n: int = 10, horizon: int = 6) -> DataFrame:
    """The single-dataset page for one imported bill (by default the largest export file):
    KPI summary, ranking, shares, monthly evolution, forecast, anomalies and saving rules."""
    chosen = F.lit(source_file) if source_file is not None else largest_source(costs)
    rows = costs.where(F.col("source_file") == chosen)
    daily = daily_grain(rows)
    sections = [
        _section("kpi_summary", agg.kpi_summary(daily), [F.lit(1)]),
        _section("service_ranking", rk.service_ranking(daily, top_n), [F.col("rank")]),
        _section("service_shares", agg.service_shares(daily), [F.col("cost").desc(), F.col("service_name")]),
        _section("monthly_evolution", agg.monthly_evolution(daily), [F.col("month_end")]),
        _section("linear_forecast", fc.linear_forecast(daily, horizon), [F.col("month_start")]),
        _section("anomalies", anom.explain_anomalies(daily), [F.col("month_end")]),
        _section("recommendations", rec.recommendations(daily), [F.col("rule")]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
