"""Row filters over canonical cost rows.

Date bounds are also applied to the ``month`` label, so a table stored
partitioned by month is pruned to the partitions in range; Catalyst does not
derive that predicate from ``usage_date`` on its own. Anchors such as "the
latest usage date" are scalar subqueries: computed once by a small aggregate
and inlined into the filter, with no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.positions import with_position


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def filter_period(costs: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= usage_date <= end``; either end open. Any bound drops undated rows."""
    start, end = _as_date(start), _as_date(end)
    out = costs
    if start is not None:
        out = out.where((F.col("month") >= F.lit(start.strftime("%Y-%m"))) & (F.col("usage_date") >= F.lit(start)))
    if end is not None:
        out = out.where((F.col("month") <= F.lit(end.strftime("%Y-%m"))) & (F.col("usage_date") <= F.lit(end)))
    return out


def filter_services(costs: DataFrame, services: Sequence[str] | None) -> DataFrame:
    """Rows whose service name equals a listed name exactly; an empty or absent list keeps all."""
    if not services:
        return costs
    return costs.where(F.col("service_name").isin(list(services)))


def filter_month_year(costs: DataFrame, month: int | None = None, year: int | None = None) -> DataFrame:
    """Rows of a month of any year, of a year, or both. Undated rows drop when a parameter is given."""
    out = costs
    if month is not None:
        out = out.where(F.month("usage_date") == F.lit(int(month)))
    if year is not None:
        out = out.where((F.col("month") >= F.lit(f"{int(year):04d}-01")) & (F.col("month") <= F.lit(f"{int(year):04d}-12"))
                        & (F.year("usage_date") == F.lit(int(year))))
    return out


def latest_date(costs: DataFrame) -> Column:
    """The latest usage date, as a scalar subquery."""
    return costs.select(F.max("usage_date")).scalar()


def filter_trailing_months(costs: DataFrame, n: int = 3) -> DataFrame:
    """Rows on or after the date n calendar months before the latest usage date.

    The cut-off is inclusive, so monthly data gives n + 1 months.
    """
    cutoff = F.add_months(latest_date(costs), -int(n))
    return costs.where(F.col("usage_date") >= cutoff)


def cost_details(costs: DataFrame, services=None, categories=None, accounts=None, regions=None) -> DataFrame:
    """Drill-down rows matching every given list, numbered by date (undated last), then line id."""
    out = costs
    for column, values in (("service_name", services), ("service_category", categories),
                           ("account_scope", accounts), ("region", regions)):
        if values:
            out = out.where(F.col(column).isin(list(values)))
    out = out.select("line_id", "usage_date", "cloud_provider", "account_scope", "service_name", "service_category",
                     "region", "cost_amount")
    numbered = with_position(out, [F.col("usage_date").asc_nulls_last(), F.col("line_id").asc()])
    return numbered.select("position", "line_id", "usage_date", "cloud_provider", "account_scope", "service_name",
                           "service_category", "region", "cost_amount")


def date_bounds(costs: DataFrame, req_start=None, req_end=None) -> DataFrame:
    """Earliest and latest usage date, and a requested range clamped to them.

    A half-given or disjoint request gives the full range. One row.
    """
    req_start, req_end = _as_date(req_start), _as_date(req_end)
    b = costs.agg(F.min("usage_date").alias("min_date"), F.max("usage_date").alias("max_date"))
    if req_start is None or req_end is None:
        start, end = F.col("min_date"), F.col("max_date")
    else:
        cs = F.greatest(F.lit(req_start), F.col("min_date"))
        ce = F.least(F.lit(req_end), F.col("max_date"))
        ok = cs <= ce
        start = F.when(ok, cs).otherwise(F.col("min_date"))
        end = F.when(ok, ce).otherwise(F.col("max_date"))
    has = F.col("max_date").isNotNull()
    return b.select("min_date", "max_date", F.when(has, start).alias("range_start"),
                    F.when(has, end).alias("range_end"))


def window_columns(anchor: Column, period_key: str = "3m", custom_range=None) -> tuple[Column, Column, Column]:
    """(start, end, days) of a reporting window anchored on ``anchor``, the latest usage date."""
    key = period_key if period_key in ("30d", "3m", "6m", "custom") else "3m"
    if key == "custom":
        lo, hi = (None, None) if not custom_range else (_as_date(custom_range[0]), _as_date(custom_range[1]))
        if lo is None and hi is None:
            key = "3m"
        else:
            if lo is not None and hi is not None and lo > hi:
                lo, hi = hi, lo
            start = F.lit(lo).cast("date")
            end = F.lit(hi).cast("date")
            has = anchor.isNotNull()
            start, end = F.when(has, start), F.when(has, end)
            return start, end, (F.datediff(end, start) + 1).cast("int")
    if key == "30d":
        start, end = F.date_sub(anchor, 29), anchor
    else:
        back = 2 if key == "3m" else 5
        start, end = F.add_months(F.trunc(anchor, "month"), -back), F.last_day(anchor)
    return start, end, (F.datediff(end, start) + 1).cast("int")


def date_window(costs: DataFrame, period_key: str = "3m", custom_range=None) -> DataFrame:
    """One row (start_date, end_date, days); all null without dated rows."""
    anchor = costs.agg(F.max("usage_date").alias("a"))
    start, end, days = window_columns(F.col("a"), period_key, custom_range)
    return anchor.select(start.alias("start_date"), end.alias("end_date"), days.alias("days"))


def filter_window(costs: DataFrame, period_key: str = "3m", custom_range=None) -> DataFrame:
    """Rows inside the window anchored on the latest usage date of ``costs`` itself.

    The bounds are scalar subqueries; the same bounds on the ``month`` label
    let a month-partitioned table skip partitions when the scan runs.
    """
    start, end, _ = window_columns(latest_date(costs), period_key, custom_range)
    open_start = period_key == "custom" and bool(custom_range) and custom_range[0] is None
    open_end = period_key == "custom" and bool(custom_range) and custom_range[1] is None
    out = costs.where(F.col("usage_date").isNotNull())
    if not open_start:
        out = out.where((F.col("month") >= F.date_format(start, "yyyy-MM")) & (F.col("usage_date") >= start))
    if not open_end:
        out = out.where((F.col("month") <= F.date_format(end, "yyyy-MM")) & (F.col("usage_date") <= end))
    return out


def filter_provider(costs: DataFrame, provider: str | None = None) -> DataFrame:
    """Rows of one provider, compared ignoring case and outer spaces; None keeps all."""
    if provider is None or str(provider).strip().upper() in ("", "ALL", "TODOS"):
        return costs
    return costs.where(F.upper(F.trim(F.col("cloud_provider"))) == F.lit(str(provider).strip().upper()))


def filter_cloud_window(costs: DataFrame, provider: str | None = None, period_key: str = "3m",
                        custom_range=None) -> DataFrame:
    """Provider filter first, then the date window anchored on what remains."""
    return filter_window(filter_provider(costs, provider), period_key, custom_range)
