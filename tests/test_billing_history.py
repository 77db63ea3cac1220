"""Row numbers, long cells, aliased exports, exchange rates, line versions and import attempts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators import aggregates, questions
from costlens.operators.positions import with_position
from costlens.plans.ingest import import_files
from costlens.sources.landing import read_billing_csv
from tests.conftest import data_dir
from tests.helpers import costs, landed


def test_positions_number_every_row_once_with_all_columns(spark):
    rows = spark.range(50_000).select((F.xxhash64("id") % 997).alias("k"), "id", F.lit("x" * 20).alias("more"))
    numbered = with_position(rows, [F.col("k").asc(), F.col("id").asc()]).toPandas().sort_values("position")
    assert numbered["position"].tolist() == list(range(1, 50_001))
    assert numbered[["k", "id"]].apply(tuple, axis=1).is_monotonic_increasing


def test_a_quoted_cell_may_be_a_megabyte_long(spark):
    cell = 'a "quoted", part ' * 60_000
    text = 'A,B\n"' + cell.replace('"', '""') + '",2\n'
    rows = read_billing_csv(landed(spark, [("/l/a", "a.csv", "2025-01-01", None, text.encode())])).orderBy("record_no").collect()
    assert rows[1]["cells"] == [cell, "2"]


def test_every_question_gets_an_answer_however_long_its_window(spark):
    asked = ["serviços mais caros dos últimos 99999999999 meses", "serviços mais caros dos últimos 100000000 meses", "mais caros dos ultimos 2 meses"]
    table = spark.createDataFrame([(i, None, q) for i, q in enumerate(asked)], "question_id long, account_id string, question string")
    bill = costs(spark, [("2020-01-05", "AWS", "S3", 5), ("2025-01-05", "AWS", "EC2", 3)])
    found = questions.answer_questions(table, bill).where("service_name IS NOT NULL").groupBy("question_id").count().collect()
    assert {r["question_id"]: r["count"] for r in found} == {0: 2, 1: 2, 2: 1}


def test_each_account_has_its_own_calendar(spark):
    bill = costs(spark, [("2025-01-05", "AWS", "S3", 5, "a"), ("2025-06-05", "AWS", "S3", 3, "a"), ("2025-02-05", "AWS", "S3", 4, "b")])
    months = aggregates.monthly_evolution(bill, keys=["account_scope"]).groupBy("account_scope").count().collect()
    assert {r["account_scope"]: r["count"] for r in months} == {"a": 6, "b": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_lines_rates_and_attempts_equal_sql(spark, folder):
    tables = data_dir(folder)
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name in ("cost_lines", "exchange_rates", "import_log", "landed_files"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    jobs.canonical_costs(spark, tables).select("month", "cloud_provider", "usage_date", "currency", "cost_amount").createOrReplaceTempView("canonical")
    db.register("canonical", spark.table("canonical").toArrow())

    latest = db.sql("""SELECT line_id, source_file, exported_at, cost_amount, n FROM (SELECT *,
        row_number() OVER (PARTITION BY line_id ORDER BY exported_at DESC, source_file DESC) r,
        len(list_distinct(list(source_file) OVER (PARTITION BY line_id))) n FROM cost_lines) WHERE r = 1 ORDER BY line_id""").fetchall()
    got = jobs.latest_cost_lines(spark, tables).orderBy("line_id")
    assert [tuple(r) for r in got.select("line_id", "source_file", "exported_at", "cost_amount", "exports").collect()] == [
        (a, b, c.replace(tzinfo=None), d, e) for a, b, c, d, e in latest]

    usd = db.sql("""WITH q AS (SELECT upper(trim(currency)) c, quoted_at, rate_id, usd_rate FROM exchange_rates WHERE usd_rate > 0),
        x AS (SELECT c.*, CASE WHEN upper(trim(c.currency)) = 'USD' THEN 1.0 ELSE (SELECT arg_max(usd_rate::DOUBLE, (quoted_at, rate_id)) FROM q
          WHERE q.c = upper(trim(c.currency)) AND q.quoted_at::DATE <= c.usage_date) END rate FROM canonical c)
        SELECT month, cloud_provider, coalesce(sum(cost_amount::DOUBLE * rate), 0), count(*) FILTER (rate IS NULL) FROM x GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    got = jobs.monthly_costs_usd(spark, tables).orderBy("month", "cloud_provider").collect()
    assert [(r[0], r[1], r[3]) for r in got] == [(u[0], u[1], u[3]) for u in usd]
    assert [r[2] for r in got] == pytest.approx([u[2] for u in usd])

    history = jobs.import_history(spark, tables)
    want = db.sql("""SELECT count(*) FROM (SELECT DISTINCT path, attempt_id FROM import_log)""").fetchall()[0][0]
    pending = db.sql("SELECT count(*) FROM landed_files WHERE path NOT IN (SELECT path FROM import_log)").fetchall()[0][0]
    assert history.where("attempt_no > 0").count() == want and history.where("status = 'pending'").count() == pending
    last = db.sql("""SELECT path, attempt_id, arg_max(lower(trim(event)), (logged_at, event_id)) FROM import_log
        WHERE lower(trim(event)) <> 'started' GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    assert [tuple(r) for r in history.where("finished_at IS NOT NULL").orderBy("path", "attempt_id").select("path", "attempt_id", "status").collect()] == last
