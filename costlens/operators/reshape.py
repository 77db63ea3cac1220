"""Wide forms of the cost table, whose services are the keys of a map.

A service that has no entry cost nothing. Maps need no list of services
beforehand, so there may be any number of them; ``service_columns`` makes
columns of those that an export should have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMN = "Custos totais($)"
DATE_COLUMN = "Data"
SERVICES_COLUMN = "services"


def by_service(value: Column) -> Column:
    """Aggregate of one row per service: the map from its name to ``value``."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct("service_name", value))))


def service_columns(wide: DataFrame, services: Sequence[str]) -> DataFrame:
    """``wide`` with a column for each listed service, 0 where it has none, instead of the map."""
    costs = dict(wide.dtypes)[SERVICES_COLUMN]
    zero = F.lit(0).cast(costs[len("map<string,"):-1])
    listed = [F.coalesce(F.element_at(SERVICES_COLUMN, F.lit(name)), zero).alias(name) for name in services]
    at = wide.columns.index(SERVICES_COLUMN)
    return wide.select(*[F.col(c) for c in wide.columns[:at]], *listed, *[F.col(c) for c in wide.columns[at + 1:]])


def long_to_wide(costs: DataFrame, services: Sequence[str] | None = None) -> DataFrame:
    """One row per date: the map from service to its sum that day, and the day's total over all services.

    With ``services`` there is a column for each of them instead. Undated rows vanish.
    """
    cells = costs.where("usage_date IS NOT NULL").groupBy("usage_date", "service_name").agg(F.sum("cost_amount").alias("cost"))
    wide = cells.groupBy("usage_date").agg(by_service(F.col("cost")).alias(SERVICES_COLUMN), F.sum("cost").alias(TOTAL_COLUMN))
    wide = wide.withColumnRenamed("usage_date", DATE_COLUMN)
    return (wide if services is None else service_columns(wide, services)).orderBy(DATE_COLUMN)
