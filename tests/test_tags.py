"""Which texts count as a resource tag."""

from pyspark.sql import functions as F

from costlens.operators.tags import costs_by_tag, tag_value
from tests.helpers import costs

# Made-up tag texts and the value of their tag "team".
TAGS = {'{"team":"a b "}': "a b ", '{"x":1,"team":"é"}': "é", '{"team":1}': None, '{"team":null}': None, '{"team":" "}': None,
        '{"team":["a"]}': None, '{"Team":"a"}': None, '{"x":{"team":"a"}}': None, '{"team":"a"': None, '{"team":"a"} b': None,
        "{'team':'a'}": None, '[{"team":"a"}]': None, '{"team":"a"},{"team":"a"}': None, "team": None, "": None, None: None,
        '{"team":"2"}': "2"}


def test_only_text_under_the_key_is_a_tag(spark):
    rows = spark.createDataFrame([(t,) for t in TAGS], "tags string")
    assert {r.tags: r.value for r in rows.withColumn("value", tag_value(F.col("tags"), "team")).collect()} == TAGS
    twice = spark.createDataFrame([('{"a.b":"x","a.b":"y"}',)], "tags string")
    assert twice.select(tag_value(F.col("tags"), "a.b")).first()[0] in ("x", "y")


def test_shares_of_a_month_without_positive_total_are_zero(spark):
    bill = costs(spark, [("2025-01-05", "AWS", "S3", 1), ("2025-01-06", "AWS", "S3", -3), ("2025-02-01", "AWS", "S3", 3),
                         ("2025-02-01", "AWS", "S3", 1)]).withColumn("tags", F.when(F.col("cost_amount") > 0, F.format_string(
                             '{"team":"t%d"}', F.col("cost_amount").cast("int"))))
    found = {(r.month, r.tag_value): (float(r.cost), r.percent) for r in costs_by_tag(bill).collect()}
    assert found == {("2025-01", "t1"): (1, 0), ("2025-01", None): (-3, 0), ("2025-02", "t3"): (3, 75), ("2025-02", "t1"): (1, 25)}
