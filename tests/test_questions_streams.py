"""Question routing, streaming jobs, distributed numbering and the isolation forest."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators.positions import with_position
from costlens.operators.questions import answer_questions, classify_questions
from costlens.plans.ingest import import_files
from costlens.session import read_table
from costlens.streaming.monthly_totals import read_monthly_totals, start_monthly_totals
from tests.helpers import costs


def _questions(spark, texts):
    # Made-up questions, as users type them.
    return spark.createDataFrame([(i + 1, dt.datetime(2025, 1, 1), None, t) for i, t in enumerate(texts)],
                                 "question_id long, asked_at timestamp, account_id string, question string")


def test_classify_questions(spark):
    texts = ["qual o maior custo?", "custo total em maio de 2001", "mais usado nos últimos 4 mês",
             "maior gasto recente", "  GASTOS DE OUTUBRO/2023  ", "serviço mais frequente em 2026", None, "🤔",
             "Qual o maior custo em abril de 2025?"]
    got = {r.question_id: r for r in classify_questions(_questions(spark, texts)).collect()}
    assert (got[1].intent, got[1].month_num, got[1].trailing_months) == ("most_expensive", None, None)
    assert (got[2].intent, got[2].month_num, got[2].year) == ("total", 5, 2001)
    assert (got[3].intent, got[3].trailing_months) == ("most_expensive", 4)
    assert got[4].trailing_months == 3
    assert (got[5].intent, got[5].month_num, got[5].year) == ("period", 10, 2023)
    assert (got[6].intent, got[6].year) == ("most_frequent", 2026)
    assert got[7].intent == "unsupported" and got[8].intent == "unsupported"
    assert (got[9].intent, got[9].month_num, got[9].year) == ("most_expensive", 4, 2025)


def test_answers_match_the_single_reports(spark):
    rows = costs(spark, [("2024-05-01", "AWS", "A", 10), ("2024-05-02", "AWS", "B", 30), ("2024-06-01", "AWS", "A", 5),
                         ("2023-05-01", "AWS", "C", 7), (None, "AWS", "C", 1)])
    q = _questions(spark, ["soma de maio", "total", "como foi maio de 2024?", "qual o mais caro?", "o mais frequente"])
    out = answer_questions(q, rows).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r.question_id, []).append(r)
    assert float(by_q[1][0].total_cost) == 47.0
    assert float(by_q[2][0].total_cost) == 53.0
    period = sorted(by_q[3], key=lambda r: r.rank)
    assert [r.service_name for r in period] == ["B", "A"] and period[0].n_dates == 2
    assert [r.service_name for r in sorted(by_q[4], key=lambda r: r.rank)] == ["B", "A", "C"]
    frequent = sorted(by_q[5], key=lambda r: r.rank)
    assert [(r.service_name, r.active_dates) for r in frequent][0] == ("A", 2)


def test_positions_match_a_global_row_number(spark):
    rng = np.random.default_rng(7)
    data = [(int(a), int(b)) for a, b in zip(rng.integers(0, 50, 3000), rng.integers(0, 1000, 3000))]
    df = spark.createDataFrame(data, "a int, b int").repartition(5)
    mine = with_position(df, [F.col("a"), F.col("b")]).select("a", "b", "position")
    theirs = df.select("a", "b", F.row_number().over(Window.orderBy("a", "b")).alias("position"))
    ordered_mine = [(r.a, r.b) for r in sorted(mine.collect(), key=lambda r: r.position)]
    ordered_theirs = [(r.a, r.b) for r in sorted(theirs.collect(), key=lambda r: r.position)]
    assert ordered_mine == ordered_theirs
    grouped = with_position(df, [F.col("a"), F.col("b")], group="a").where("a = 3").orderBy("position").collect()
    assert [r.position for r in grouped] == list(range(1, len(grouped) + 1))


def test_monthly_totals_stream_equals_batch(spark, small_tables):
    out = tempfile.mkdtemp(prefix="costlens-stream-")
    lines = read_table(spark, small_tables, "cost_lines")
    query = start_monthly_totals(spark, f"{small_tables}/cost_lines.parque[t]", lines.schema, f"{out}/result",
                                 f"{out}/checkpoint")
    query.awaitTermination()
    streamed = {r.month: r.cost for r in read_monthly_totals(spark, f"{out}/result").collect()}
    batch = {r.month: r.cost for r in jobs.monthly_totals(spark, small_tables).collect()}
    assert streamed == batch
    # A restart over the same input counts nothing twice.
    start_monthly_totals(spark, f"{small_tables}/cost_lines.parque[t]", lines.schema, f"{out}/result",
                         f"{out}/checkpoint").awaitTermination()
    assert {r.month: r.cost for r in read_monthly_totals(spark, f"{out}/result").collect()} == batch


def _plain_classify(question):
    import re
    q = (question or "").lower()
    intents = (("most_expensive", ("mais consumido", "mais caro", "maior custo", "maior gasto", "maior valor",
                                   "mais usado", "mais utilizado")),
               ("most_frequent", ("maior frequencia", "mais frequente")), ("total", ("total", "soma")))
    months = ("janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro",
              "novembro", "dezembro")
    month = next((i for i, m in enumerate(months, 1) if re.search(r"(?<!\w)" + m + r"(?!\w)", q)), None)
    intent = next((name for name, words in intents if any(w in q for w in words)), None)
    intent = intent or ("period" if month is not None else "unsupported")
    year = re.search(r"\b(20[0-9]{2})\b", q)
    trailing = None
    if intent == "most_expensive" and any(w in q for w in ("ultimos", "últimos", "recente")):
        count = re.search(r"([0-9]+)[ \t\n\r\f\v]*(meses|mês)", q)
        trailing = int(count.group(1)) if count else 3
    return intent, month, int(year.group(1)) if year else None, trailing


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_classification_matches_plain_reading(spark, folder):
    import os
    import pyarrow.parquet as pq

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "cost_questions.parquet")
    rows = pq.read_table(path, columns=["question_id", "question"]).to_pylist()
    want = {r["question_id"]: _plain_classify(r["question"]) for r in rows}
    got = {r.question_id: (r.intent, r.month_num, r.year, r.trailing_months)
           for r in classify_questions(read_table(spark, os.path.dirname(path), "cost_questions")).collect()}
    assert got == want


def _plain_answer(rows, account, intent, month, year, trailing):
    """(ranked services, total, dates) for one question, from all rows of its account."""
    mine = [r for r in rows if account is None or r.account_scope == account]
    dated = [r.usage_date for r in mine if r.usage_date]
    if trailing is not None:
        latest = max(dated, default=None)
        first = latest and latest.year * 12 + latest.month - 1 - min(trailing, 12 * 1000)
        last_day = latest and calendar.monthrange(first // 12, first % 12 + 1)[1]
        since = latest and dt.date(first // 12, first % 12 + 1, min(latest.day, last_day))
        mine = [r for r in mine if r.usage_date and r.usage_date >= since]
    elif month or year:
        mine = [r for r in mine if r.usage_date and month in (None, r.usage_date.month) and year in (None, r.usage_date.year)]
    sums, days = Counter(), Counter()
    for r in mine:
        sums[r.service_name] += r.cost_amount
        days[r.service_name, r.usage_date] += r.cost_amount
    n_dates = len({r.usage_date for r in mine if r.usage_date})
    if intent == "most_frequent":
        sums = Counter(name for (name, day), cost in days.items() if day and cost > 0)
    best = sorted(((-v, k) for k, v in sums.items() if v > 0))[:5 if intent == "period" else 10]
    return [] if intent == "total" else [(k, -v) for v, k in best], sum(sums.values()), n_dates


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_equal_a_plain_reading_of_all_rows(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.canonical_costs(spark, tables).select("account_scope", "usage_date", "service_name", "cost_amount").collect()
    accounts = {r.question_id: r.account_id for r in read_table(spark, tables, "cost_questions").collect()}
    answers = defaultdict(list)
    for r in jobs.answer_questions(spark, tables).collect():
        answers[r.question_id].append(r)
    assert answers.keys() == accounts.keys()
    cents = lambda cost: cost.quantize(Decimal("0.01"), ROUND_HALF_UP)
    seen = {}
    for q in jobs.classify_questions(spark, tables).collect():
        got = sorted(answers[q.question_id], key=lambda r: r.rank or 0)
        if q.intent == "unsupported":
            assert [r.service_name for r in got] == [None]
            continue
        key = (accounts[q.question_id], q.intent, q.month_num, q.year, q.trailing_months)
        ranked, total, n_dates = seen.setdefault(key, _plain_answer(rows, *key))
        frequent = q.intent == "most_frequent"
        assert [(r.service_name, r.active_dates if frequent else r.cost) for r in got if r.rank] == [
            (name, value if frequent else cents(value)) for name, value in ranked], key
        if q.intent in ("total", "period"):
            assert {r.total_cost for r in got} == {cents(Decimal(total))}, key
        assert {r.dates_examined if frequent else r.n_dates for r in got} == {
            n_dates if q.intent in ("most_frequent", "period") else None}, key
