"""Wide tables over very many services."""

from pyspark.sql import functions as F

from costlens.operators import aggregates
from costlens.operators.reshape import long_to_wide
from tests.helpers import costs


def test_a_hundred_thousand_services_need_no_list_of_columns(spark):
    one = costs(spark, [("2025-01-05", "AWS", "S3", 2)])
    many = one.drop("service_name").join(spark.range(100_000).select(F.concat(F.lit("s"), "id").alias("service_name")))
    wide = long_to_wide(many).select(F.size("services"), F.col("services")["s99999"], "`Custos totais($)`").first()
    assert (wide[0], int(wide[1]), int(wide[2])) == (100_000, 2, 200_000)
    table = aggregates.statistics_table(many)
    assert [tuple(r) for r in table.select("statistic", F.size("services"), F.col("services")["s7"]).collect()] == [
        (name, 100_000, 2.0) for name in ("sum", "mean", "max", "min")]
