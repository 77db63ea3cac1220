"""Unit prices of OCI usage, from exports that carry both quantity and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import month_label
from costlens.labels import DEFAULT_CURRENCY, MISSING_SERVICE, NO_DATE
from costlens.sources.layouts import converted_quantity, data_records, file_layouts, finite_number, named_cell, record_date

KINDS = ("service_name", "region", "units", "measure", "currency")


def oci_unit_prices(landed: DataFrame, records: DataFrame) -> DataFrame:
    """What a unit of each OCI service cost per month, and how that changed since the last month with a price.

    Files with the same bytes count once. Records need a quantity and a cost
    that are numbers.
    """
    files = file_layouts(landed, records).where("layout = 'OCI' AND oci_cost IS NOT NULL").drop("headers")
    first = files.join(landed.select("path", F.sha2("content", 256).alias("checksum")), "path").groupBy("checksum").agg(F.min("path").alias("path"))
    rows = data_records(records).join(files.join(first, "path", "left_semi"), "path")

    def cell(position: str) -> Column:
        return F.get("cells", F.col(position) - 1)

    def upper(position: str, default: str) -> Column:
        return F.coalesce(F.upper(named_cell(F.col(position))), F.lit(default))

    priced = rows.select(
        month_label(record_date("OCI")).alias("month"),
        F.when(F.trim(cell("oci_service")) != "", cell("oci_service")).otherwise(MISSING_SERVICE).alias("service_name"),
        F.coalesce(cell("oci_region"), F.lit("")).alias("region"), upper("oci_units", "").alias("units"), upper("oci_measure", "").alias("measure"),
        upper("oci_currency", DEFAULT_CURRENCY).alias("currency"),
        converted_quantity(finite_number(cell("oci_quantity")), cell("oci_units"), cell("oci_measure")).alias("quantity"),
        finite_number(cell("oci_cost")).alias("cost")).dropna(subset=["quantity", "cost"])
    months = priced.groupBy("month", *KINDS).agg(F.sum("quantity").alias("quantity"), F.sum("cost").alias("cost")).withColumn(
        "unit_price", F.try_divide("cost", "quantity"))
    # One row for each month of a kind of usage; the undated one sorts last.
    before = F.last(F.nullif("unit_price", F.lit(0.0)), ignorenulls=True).over(
        Window.partitionBy(*KINDS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    return months.withColumn("price_change_pct", F.when(F.col("month") != NO_DATE, (F.col("unit_price") / before - 1) * 100))
