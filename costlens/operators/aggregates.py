"""Aggregate reports over canonical cost rows.

Every report groups first (partial aggregation on the map side, then one
shuffle on the grouping keys) and only then ranks, pivots or fills calendars,
so windows and generators run on monthly or daily sums, never on raw rows.
Grand totals are scalar subqueries; pivots use values collected from small
aggregates (a handful of providers or categories).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import SUM_MONEY, money, percent, share_pct
from costlens.labels import NO_DATE, STANDARD_PROVIDERS
from costlens.operators.filters import filter_month_year, filter_services
from costlens.operators.positions import rank_small, with_position
from costlens.operators.reshape import SERVICES_COLUMN, by_service, service_columns
from costlens.session import checkpointed

def _zero() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def _sum_cost(name: str = "cost") -> Column:
    return F.sum("cost_amount").alias(name)


def dated_rows(costs: DataFrame) -> DataFrame:
    return costs.where(F.col("usage_date").isNotNull())


def _month_order(month: Column) -> list[Column]:
    """Time order of month labels with the no-date label last."""
    return [(month == F.lit(NO_DATE)).asc(), month.asc()]


def daily_totals(costs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact total per usage date present (per key); undated rows give no row."""
    return dated_rows(costs).groupBy(*keys, "usage_date").agg(_sum_cost())


def service_totals(costs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact total per service name (undated rows included), ranked by cost then name (within each key)."""
    totals = costs.groupBy(*keys, "service_name").agg(_sum_cost())
    order = [F.col("cost").desc(), F.col("service_name").asc()]
    if keys:
        # One row per service of a key: the window is bounded by the services.
        ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    else:
        ranked = with_position(totals, order, name="rank")
    return ranked.select(*keys, "rank", "service_name", "cost")


def overall_metrics(costs: DataFrame) -> DataFrame:
    """Sum, mean, max and min of the daily totals, rounded; zeros without dated rows."""
    d = daily_totals(costs)
    return d.agg(
        money(F.coalesce(F.sum("cost"), _zero())).alias("total_cost"),
        money(F.coalesce(F.avg("cost"), _zero())).alias("average_cost"),
        money(F.coalesce(F.max("cost"), _zero())).alias("max_cost"),
        money(F.coalesce(F.min("cost"), _zero())).alias("min_cost"),
    )


def _key_total(sums: DataFrame, col: str, keys: Sequence[str]) -> Column:
    """The grand total of ``col``: a scalar subquery, or a sum over each key's (bounded) rows."""
    if keys:
        return F.sum(col).over(Window.partitionBy(*keys))
    return sums.select(F.sum(col)).scalar()


def service_shares(costs: DataFrame, services: Sequence[str] | None = None, exact: bool = False,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Cost and percent of the selected services' total; percent 0 when that total is not positive."""
    totals = filter_services(costs, services).groupBy(*keys, "service_name").agg(_sum_cost("exact"))
    grand = _key_total(totals, "exact", keys)
    out = totals.select(*keys, "service_name", money("exact").alias("cost"),
                        percent(F.col("exact"), grand, positive_only=True).alias("percent"), "exact")
    return out if exact else out.drop("exact")


def month_calendar_bounds(costs: DataFrame) -> tuple[Column, Column]:
    """First and last calendar month (as month starts) of the dated rows, as scalar subqueries."""
    b = costs.select(F.struct(F.trunc(F.min("usage_date"), "month").alias("lo"),
                              F.trunc(F.max("usage_date"), "month").alias("hi")))
    s = b.scalar()
    return s.getField("lo"), s.getField("hi")


def monthly_evolution(costs: DataFrame, services: Sequence[str] | None = None,
                      series_col: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Dense monthly series with empty months as 0.

    Without a list, one series 'total'; with a list, one series per listed
    service that occurs; ``series_col`` makes one series per value of that
    column; with ``keys`` every key has its own series. The calendar runs
    from the first to the last dated month of the whole input, or of each key.
    A series' sums are put into one map, bounded by the months there are, and
    its calendar is read from that, so the lines are summed only once.
    """
    dated = dated_rows(costs)
    if series_col is not None:
        series = F.col(series_col)
        rows = dated
    elif services:
        series = F.col("service_name")
        rows = filter_services(dated, services)
    else:
        series = F.lit("total")
        rows = dated
    sparse = rows.groupBy(*keys, series.alias("series"), F.trunc("usage_date", "month").alias("month_start")).agg(
        _sum_cost("sparse_cost"))
    dense = sparse.groupBy(*keys, "series").agg(F.map_from_entries(F.collect_list(F.struct(
        "month_start", F.coalesce("sparse_cost", _zero())))).alias("sums"))
    if keys:
        spans = dated.groupBy(*keys).agg(F.trunc(F.min("usage_date"), "month").alias("lo"),
                                         F.trunc(F.max("usage_date"), "month").alias("hi"))
        same = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
        dense = dense.alias("d").join(spans.alias("s"), same).select("d.*", "s.lo", "s.hi")
    else:
        lo, hi = month_calendar_bounds(dated)
        dense = dense.withColumns({"lo": lo, "hi": hi})
    months = dense.select(*keys, "series", "sums", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.select(*keys, "series", F.last_day("month_start").alias("month_end"),
                         F.coalesce(F.element_at("sums", F.col("month_start")), _zero()).alias("cost"))


def service_stats(costs: DataFrame, services: Sequence[str] | None = None) -> DataFrame:
    """Per-service statistics over the full grid of dated days, missing days counting as 0.

    Computed by arithmetic on per-(date, service) sums: the grid itself is never built.
    Those sums are stored once, so the lines are read once.
    """
    daily = checkpointed(dated_rows(costs).groupBy("usage_date", "service_name").agg(_sum_cost("day_cost")))
    n = daily.select(F.countDistinct("usage_date")).scalar()
    per = filter_services(daily, services).groupBy("service_name").agg(
        F.sum("day_cost").alias("total_cost"), F.max("day_cost").alias("mx"), F.min("day_cost").alias("mn"),
        F.count(F.lit(1)).alias("days"))
    grand = per.select(F.sum("total_cost")).scalar()
    missing = F.col("days") < n
    return per.select(
        "service_name", "total_cost",
        (F.col("total_cost").cast("double") / n.cast("double")).alias("average_cost"),
        F.when(missing, F.greatest(F.col("mx"), _zero())).otherwise(F.col("mx")).cast(SUM_MONEY).alias("max_cost"),
        F.when(missing, F.least(F.col("mn"), _zero())).otherwise(F.col("mn")).cast(SUM_MONEY).alias("min_cost"),
        F.when(grand > 0, share_pct(F.col("total_cost"), grand)).otherwise(F.lit(0.0)).alias("percent"),
        n.cast("long").alias("record_count"),
    )


def statistics_table(costs: DataFrame, services: Sequence[str] | None = None) -> DataFrame:
    """Sum, mean, max and min as rows (``statistic``), each a map from service to its figure.

    With ``services`` there is a column for each of them instead.
    """
    cells = [(1, "sum", "total_cost"), (2, "mean", "average_cost"), (3, "max", "max_cost"), (4, "min", "min_cost")]
    long = service_stats(costs, services).select("service_name", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(label).alias("statistic"), F.col(col).cast("double").alias("v"))
        for k, label, col in cells])))
    wide = long.groupBy("k", "statistic").agg(by_service(F.col("v")).alias(SERVICES_COLUMN)).orderBy("k").drop("k")
    return service_columns(wide, services) if services else wide


def highlight_columns(costs: DataFrame, services: Sequence[str] | None = None) -> dict[str, Column]:
    """Scalar columns naming the dearest and cheapest service and the peak and lowest month."""
    svc = filter_services(costs, services).groupBy("service_name").agg(_sum_cost())
    s = svc.select(F.struct(
        F.min_by("service_name", F.struct((-F.col("cost")).alias("c"), F.col("service_name"))).alias("peak"),
        F.min_by("service_name", F.struct(F.col("cost"), F.col("service_name"))).alias("low"))).scalar()
    dense = monthly_evolution(costs)
    m = dense.select(F.struct(
        F.date_format(F.min_by("month_end", F.struct((-F.col("cost")).alias("c"), F.col("month_end"))),
                      "yyyy-MM").alias("peak"),
        F.date_format(F.min_by("month_end", F.struct(F.col("cost"), F.col("month_end"))), "yyyy-MM").alias("low"),
    )).scalar()
    return {"peak_service": s.getField("peak"), "lowest_service": s.getField("low"),
            "peak_month": m.getField("peak"), "lowest_month": m.getField("low")}


def highlights(costs: DataFrame, services: Sequence[str] | None = None) -> DataFrame:
    """One row: peak and lowest service (after the service filter) and month (never filtered)."""
    h = highlight_columns(costs, services)
    return costs.sparkSession.range(1).select(*[h[k].alias(k) for k in (
        "peak_service", "lowest_service", "peak_month", "lowest_month")])


def kpi_summary(costs: DataFrame, services: Sequence[str] | None = None) -> DataFrame:
    """Daily-total statistics over all rows plus the highlights for ``services``."""
    h = highlight_columns(costs, services)
    return overall_metrics(costs).select(
        "total_cost", "average_cost", "max_cost", "min_cost",
        *[h[k].alias(k) for k in ("peak_month", "lowest_month", "peak_service", "lowest_service")])


def monthly_totals(costs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sparse total per month label ('Sem data' last), optionally per key."""
    sums = costs.groupBy(*keys, "month").agg(_sum_cost("exact"))
    out = sums.select(*keys, "month", money("exact").alias("cost"))
    if keys:
        return out
    # At most one row per calendar month: a bounded set, numbered in one task.
    numbered = rank_small(out, _month_order(F.col("month")), name="position")
    return numbered.select(F.col("position").cast("long").alias("position"), "month", "cost")


def monthly_trend(costs: DataFrame, providers: Sequence[str] = STANDARD_PROVIDERS,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Monthly cost of each standard provider side by side; the total counts only those."""
    aggs = [F.coalesce(F.sum(F.when(F.col("cloud_provider") == p, F.col("cost_amount"))), _zero()).alias(p)
            for p in providers]
    sums = costs.groupBy(*keys, "month").agg(*aggs)
    total = None
    for p in providers:
        total = F.col(p) if total is None else total + F.col(p)
    return sums.select(*keys, "month", *[money(p).alias(p) for p in providers], money(total).alias("total"))


def _filled_grid(costs: DataFrame, row_key: str, col_key: str, extra_values: Sequence[str] = ()) -> DataFrame:
    """Sums for every (row value present, column value present) pair, 0 when absent.

    The lines are read once, into sums per pair; the column values come from
    those few sums.
    """
    sums = checkpointed(costs.groupBy(row_key, col_key).agg(_sum_cost("exact")))
    present = F.collect_set(col_key)
    values = F.array_union(F.array(*map(F.lit, extra_values)), present) if extra_values else present
    pair = F.when(F.col(col_key).isNotNull(), F.struct(col_key, "exact"))
    found = sums.groupBy(row_key).agg(F.map_from_entries(F.collect_list(pair)).alias("found"))
    grid = found.select(row_key, "found", F.explode(sums.select(values).scalar()).alias("stack"))
    return grid.select(row_key, "stack", F.coalesce(F.try_element_at("found", F.col("stack")), _zero()).alias("exact"))


def monthly_stacked(costs: DataFrame, stack_by: str = "cloud") -> DataFrame:
    """Month by category (``stack_by='category'``) or by provider, zero-filled, in long form."""
    col = "service_category" if stack_by == "category" else "cloud_provider"
    long = _filled_grid(costs, "month", col)
    return long.select("month", "stack", money("exact").alias("cost"))


def cloud_share(costs: DataFrame, providers: Sequence[str] = STANDARD_PROVIDERS,
                keys: Sequence[str] = ()) -> DataFrame:
    """Always one row per standard provider (per key): cost and percent of the total over all providers."""
    aggs = [F.coalesce(F.sum(F.when(F.col("cloud_provider") == p, F.col("cost_amount"))), _zero()).alias(f"p{i}")
            for i, p in enumerate(providers)]
    one = costs.groupBy(*keys).agg(F.coalesce(F.sum("cost_amount"), _zero()).alias("grand"), *aggs)
    rows = F.array(*[F.struct(F.lit(p).alias("cloud_provider"), F.col(f"p{i}").alias("exact"))
                     for i, p in enumerate(providers)])
    return one.select(*keys, "grand", F.inline(rows)).select(
        *keys, "cloud_provider", money("exact").alias("cost"),
        percent(F.col("exact"), F.col("grand")).alias("percent"))


def category_cloud_matrix(costs: DataFrame, providers: Sequence[str] = STANDARD_PROVIDERS) -> DataFrame:
    """Category by provider sums in long form; the standard providers always appear."""
    long = _filled_grid(costs, "service_category", "cloud_provider", providers)
    return long.select("service_category", F.col("stack").alias("cloud_provider"), money("exact").alias("cost"))


def category_summary(costs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cost and percent of the total per category (per key); percent 0 when the total is 0."""
    sums = costs.groupBy(*keys, "service_category").agg(_sum_cost("exact"))
    grand = _key_total(sums, "exact", keys)
    return sums.select(*keys, "service_category", money("exact").alias("cost"),
                       percent(F.col("exact"), grand).alias("percent"))


def service_monthly_series(costs: DataFrame, service: str | None = None) -> DataFrame:
    """One service's positive monthly sums in time order.

    Without a name, the costliest service overall (ties by name) is shown.
    """
    if service is None:
        totals = costs.groupBy("service_name").agg(_sum_cost())
        name = totals.select(F.min_by("service_name", F.struct((-F.col("cost")).alias("c"),
                                                               F.col("service_name")))).scalar()
    else:
        name = F.lit(service)
    rows = dated_rows(costs).where(F.col("service_name") == name)
    sums = rows.groupBy("month").agg(_sum_cost("exact")).where(F.col("exact") > 0)
    return sums.select("month", money("exact").alias("cost")).orderBy("month")


def dimension_values(costs: DataFrame) -> DataFrame:
    """Distinct non-null services, categories, accounts and regions, numbered per dimension in binary order."""
    dims = (("service", "service_name"), ("category", "service_category"), ("account", "account_scope"),
            ("region", "region"))
    pairs = costs.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("value")) for d, c in dims
    ]))).where(F.col("value").isNotNull()).distinct()
    return with_position(pairs, [F.col("dimension").asc(), F.col("value").asc()], group="dimension").select(
        "dimension", "value", "position")


def period_total(costs: DataFrame, month: int | None = None, year: int | None = None) -> DataFrame:
    """Total cost of a month of the year, a year, or both; 0 when nothing matches."""
    rows = filter_month_year(costs, month, year)
    return rows.agg(money(F.coalesce(F.sum("cost_amount"), _zero())).alias("total_cost"))


def top_list(sums: DataFrame, n: int, name_col: str = "service_name", cost_col: str = "exact") -> Column:
    """Scalar array of the ``n`` largest positive (name, cost) pairs, largest first, ties by name."""
    top = sums.where(F.col(cost_col) > 0).orderBy(F.col(cost_col).desc(), F.col(name_col).asc()).limit(n)
    arr = F.sort_array(F.collect_list(F.struct(
        (-F.col(cost_col)).alias("k"), F.col(name_col).alias("n"), money(cost_col).alias("c"))))
    items = F.transform(arr, lambda s: F.struct(s.getField("n").alias(name_col), s.getField("c").alias("cost")))
    return top.select(items).scalar()


def period_summary(costs: DataFrame, month: int | None = None, year: int | None = None, top_n: int = 5) -> DataFrame:
    """Distinct dates, total and the five costliest positive services of a month or year."""
    rows = filter_month_year(costs, month, year)
    svc = rows.groupBy("service_name").agg(_sum_cost("exact"))
    return rows.agg(
        F.countDistinct("usage_date").alias("n_dates"),
        money(F.coalesce(F.sum("cost_amount"), _zero())).alias("total_cost"),
    ).select("n_dates", "total_cost", top_list(svc, top_n).alias("top_services"))


def cost_by_currency(costs: DataFrame) -> DataFrame:
    """Exact cost per currency code as written and month label, with each currency's row count.

    Amounts are never converted, so every other report adds currencies
    together; this table shows how much of each total is in which currency.
    """
    sums = costs.groupBy("currency", "month").agg(_sum_cost("exact"), F.count(F.lit(1)).alias("lines"))
    return sums.select("currency", "month", money("exact").alias("cost"), "lines")
