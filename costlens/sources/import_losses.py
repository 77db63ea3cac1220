"""What exports lose on import: cells and records that the normalizers pass over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions import MONEY, SUM_MONEY
from costlens.sources.layouts import PLAIN_DECIMAL, data_records, file_layouts, record_date

TOLERANCE = 0.01  # how far a row's total may be from the sum of its cells


def _sum(amounts: Column) -> Column:
    return F.aggregate(amounts, F.lit(0).cast(SUM_MONEY), lambda total, x: (total + F.coalesce(x, F.lit(0))).cast(SUM_MONEY))


def faulty_records(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Every data record of a readable file with what is wrong with it.

    Columns: path, record_no, layout, undated, unreadable (its number of
    amounts that are no number), dropped_cost (readable amounts that give no
    cost row) and wrong_total. All cells of a record stay in its row.
    """
    rows = data_records(records).join(file_layouts(landed, records).drop("headers").where("layout IS NOT NULL"), "path")
    layout = F.col("layout")

    def cell(position: str) -> Column:
        return F.get("cells", F.col(position) - 1)

    services = F.filter("cells", lambda c, i: (i + 1 != F.col("date_pos")) & (i < F.col("n_columns")) & (
        F.col("total_pos").isNull() | (i + 1 != F.col("total_pos"))))
    texts = (F.when(layout == "WIDE", services).when(layout == "OCI", F.array(cell("oci_quantity")))
             .when(layout == "AWS", F.array(cell("aws_amount"))).otherwise(F.array(cell("total_pos"))))
    date = F.when(layout == "WIDE", record_date("WIDE")).when(layout == "OCI", record_date("OCI")).when(
        layout == "AWS", record_date("AWS")).otherwise(record_date("LONG"))
    rows = rows.withColumn("texts", F.transform(F.filter(texts, lambda t: F.trim(t) != ""), lambda t: F.trim(t))).withColumn("usage_date", date)

    # A quantity may be any finite number, other amounts must fit the store; long tables take plain decimals only.
    quantity = lambda t: F.abs(t.try_cast("double")) < float("inf")
    unreadable = (F.when(layout == "OCI", F.size(F.filter("texts", lambda t: ~F.coalesce(quantity(t), F.lit(False)))))
                  .when(layout == "LONG", F.size(F.filter("texts", lambda t: ~t.rlike(PLAIN_DECIMAL))))
                  .otherwise(F.size(F.filter("texts", lambda t: t.try_cast(MONEY).isNull()))))
    amounts = F.when(layout == "WIDE", F.transform("texts", lambda t: t.try_cast(MONEY)))
    undated = F.col("usage_date").isNull()
    total = F.when(layout == "WIDE", F.trim(cell("total_pos")).try_cast(MONEY))
    return rows.withColumns({"undated": undated, "unreadable": unreadable, "amounts": amounts}).select(
        "path", "record_no", "layout", "undated", "unreadable",
        F.coalesce(_sum(F.filter("amounts", lambda x: F.col("undated") | (x < 0))), F.lit(0)).cast(SUM_MONEY).alias("dropped_cost"),
        F.coalesce(F.abs(total - _sum(F.col("amounts"))) > TOLERANCE, F.lit(False)).alias("wrong_total"))


def import_losses(landed: DataFrame, records: DataFrame, quarantine: str) -> DataFrame:
    """One row per landed file with what its import passes over; faulty records go to the ``quarantine`` folder.

    The quarantine table has path, record_no and reason, once for each fault.
    Files that no layout reads have a null layout and zeros.
    """
    found = faulty_records(landed, records)
    reasons = (("unreadable or missing date", F.col("undated")), ("unreadable amount", F.col("unreadable") > 0),
               ("amounts without a cost row", F.col("dropped_cost") != 0), ("wrong total", F.col("wrong_total")))
    faults = found.select("path", "record_no", F.explode(F.array_compact(F.array(*[
        F.when(test, F.lit(reason)) for reason, test in reasons]))).alias("reason"))
    faults.write.mode("overwrite").parquet(quarantine)
    # Layouts come from the files, since one may have no data record at all.
    sums = found.groupBy("path").agg(
        F.count("*").alias("records"), F.count_if("undated").alias("undated_records"), F.sum("unreadable").alias("unreadable_amounts"),
        F.sum("dropped_cost").cast(SUM_MONEY).alias("dropped_cost"), F.count_if("wrong_total").alias("wrong_totals"))
    files = landed.select("path").join(file_layouts(landed, records).select("path", F.lower("layout").alias("layout")), "path", "left")
    return files.join(sums, "path", "left").select("path", "layout", *[
        F.coalesce(c, F.lit(0)).cast(sums.schema[c].dataType).alias(c) for c in sums.columns if c != "path"])
