"""Costs charged back by resource tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from costlens.functions import money, percent
from costlens.session import checkpointed


def tag_value(tags: Column, key: str) -> Column:
    """The text under ``key`` at the top level of a JSON object; null if there is none.

    Numbers, other values and blank text are no tags. A text that isn't one
    valid JSON object has no tags at all.
    """
    # Parsed as the only item of a list, so text behind the object makes it invalid.
    # Only the wanted key is kept, as a variant, which tells text from numbers.
    objects = F.from_json(F.concat(F.lit("["), tags, F.lit("]")), ArrayType(StructType([StructField(key, VariantType())])),
                          {"allowSingleQuotes": "false"})
    value = F.get(objects, F.lit(0)).getField(key)
    text = F.try_variant_get(value, "$", "string")
    return F.when((F.size(objects) == 1) & (F.schema_of_variant(value) == "STRING") & (F.trim(text) != ""), text)


def costs_by_tag(costs: DataFrame, tag_key: str = "team") -> DataFrame:
    """Monthly cost per value of a resource tag, and its share of the month; costs without the tag have a null value."""
    sums = checkpointed(costs.groupBy("month", tag_value(F.col("tags"), tag_key).alias("tag_value")).agg(
        F.sum("cost_amount").alias("cost")))
    months = sums.groupBy("month").agg(F.sum("cost").alias("total"))
    return sums.join(months, "month").select("month", "tag_value", money(F.col("cost")).alias("cost"),
                                             percent(F.col("cost"), F.col("total"), positive_only=True).alias("percent"))
