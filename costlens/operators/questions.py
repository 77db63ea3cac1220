"""Answering a table of Portuguese cost questions in one job.

``classify_questions`` turns free text into an intent and period columns
with native regular expressions. ``answer_questions`` answers them without a
driver loop. A question asks about one account, or all, and one period. The sums
of every period are prepared first, each under its own key, so a question meets
exactly the rows of its answer: one for each service, whatever the period's length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import SUM_MONEY, money, word_pattern
from costlens.labels import DEFAULT_TRAILING_MONTHS, MONTH_NAMES, QUESTION_INTENTS, RECENT_WORDS
from costlens.session import checkpointed

YEAR_PATTERN = r"(?<![\p{L}\p{N}_])(20\d{2})(?![\p{L}\p{N}_])"
COUNT_PATTERN = r"(\d+)\s*(meses|mês)"


# Names of periods beside those of the calendar.
ALL_TIME = "all"
LAST = "last "


def _any(text: Column, words) -> Column:
    test = None
    for word in words:
        hit = text.contains(word)
        test = hit if test is None else test | hit
    return test


def classify_questions(questions: DataFrame) -> DataFrame:
    """Intent, month number, year and trailing-month count of every question.

    Month names must be whole words, so 'maior' never reads as 'maio'.
    """
    q = F.lower(F.coalesce(F.col("question"), F.lit("")))
    month_num = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        hit = q.rlike(word_pattern(name))
        month_num = F.when(hit, F.lit(i)) if month_num is None else month_num.when(hit, F.lit(i))
    month_num = month_num.otherwise(F.lit(None).cast("int"))
    intent = None
    for name, words in QUESTION_INTENTS:
        hit = _any(q, words)
        intent = F.when(hit, F.lit(name)) if intent is None else intent.when(hit, F.lit(name))
    intent = intent.when(month_num.isNotNull(), F.lit("period")).otherwise(F.lit("unsupported"))
    year_text = F.regexp_extract(q, YEAR_PATTERN, 1)
    count_text = F.regexp_extract(q, COUNT_PATTERN, 1)
    trailing = F.when(
        (intent == "most_expensive") & _any(q, RECENT_WORDS),
        F.when(count_text == "", F.lit(DEFAULT_TRAILING_MONTHS)).otherwise(
            F.coalesce(count_text.try_cast("int"), F.lit(2**31 - 1))))  # a number too large for months means all of them
    return questions.select(
        F.col("question_id"), intent.alias("intent"), month_num.cast("int").alias("month_num"),
        year_text.try_cast("int").alias("year"), trailing.cast("int").alias("trailing_months"))


def _with_periods(rows: DataFrame, month: Column) -> DataFrame:
    """Each row once for every calendar period that holds ``month``: all time, its year, that month of any year, and itself."""
    labels = F.array(F.lit(ALL_TIME), *[F.date_format(month, pattern) for pattern in ("yyyy", "MM", "yyyy-MM")])
    return rows.withColumn("period", F.explode(F.when(month.isNull(), F.array(F.lit(ALL_TIME))).otherwise(labels)))


def _months_back(date: Column, latest: Column) -> Column:
    """The smallest n for which ``date`` is in the n months up to ``latest``."""
    apart = (F.year(latest) - F.year(date)) * 12 + F.month(latest) - F.month(date)
    return apart + F.when(date >= F.add_months(latest, -apart), 0).otherwise(1)


def period_sums(days: DataFrame, spans: DataFrame) -> DataFrame:
    """(account, period, service_name, cost, active): every service's cost and active days in every period.

    ``days`` has the sums of each (account, usage_date, service_name). Periods
    are those of the calendar, and 'last n' for the n months up to the account's
    latest date, n from 0 to the ``months`` of ``spans``. The latter are running
    sums. At most about 14 months' worth of rows result for each month there is.
    """
    month = F.trunc("usage_date", "month")
    monthly = days.groupBy("account", "service_name", month.alias("month")).agg(
        F.sum("cost").alias("cost"), F.count_if((F.col("cost") > 0) & F.col("usage_date").isNotNull()).alias("active"))
    calendar = _with_periods(monthly, F.col("month")).groupBy("account", "period", "service_name").agg(
        F.sum("cost").alias("cost"), F.sum("active").alias("active"))

    dated = days.where("usage_date IS NOT NULL").alias("d").join(spans.alias("s"), F.col("d.account").eqNullSafe(F.col("s.account")))
    recent = dated.groupBy("d.account", "service_name", "months", _months_back(F.col("usage_date"), F.col("latest")).alias("back")).agg(
        F.sum("cost").alias("cost"))
    backwards = Window.partitionBy("account", "service_name").orderBy("back")
    running = recent.withColumns({"cost": F.sum("cost").over(backwards), "next": F.lead("back").over(backwards)})
    # A running sum holds until the next month that has costs.
    lengths = F.explode(F.sequence("back", F.coalesce(F.col("next") - 1, "months")))
    trailing = running.select("account", "service_name", "cost", lengths.alias("n")).select(
        "account", F.concat(F.lit(LAST), "n").alias("period"), "service_name", "cost", F.lit(0).cast("long").alias("active"))
    return calendar.unionByName(trailing)


def answer_questions(questions: DataFrame, costs: DataFrame, top_n: int = 10, summary_top: int = 5) -> DataFrame:
    """One or more answer rows per question.

    Columns: question_id, intent, month_num, year, trailing_months, then
    ``rank``/``service_name``/``cost``/``active_dates`` for ranked answers,
    ``total_cost``, ``n_dates`` and ``dates_examined`` for scalar ones.
    Unsupported questions get one row with their intent and no figures.
    A question with an account answers over that account only. A trailing
    window replaces any month or year the question also names.
    """
    daily = costs.groupBy(F.col("account_scope").alias("account"), "usage_date", "service_name").agg(F.sum("cost_amount").alias("cost"))
    # Stored first, so that the sums of all accounts together come from these and not from the lines again.
    daily = checkpointed(daily)
    everywhere = daily.groupBy("usage_date", "service_name").agg(F.sum("cost").alias("cost")).withColumn("account", F.lit(None).cast("string"))
    days = daily.unionByName(everywhere)
    spans = days.groupBy("account").agg(F.max("usage_date").alias("latest"), F.min("usage_date").alias("first")).select(
        "account", "latest", _months_back(F.col("first"), F.col("latest")).alias("months"))

    classified = classify_questions(questions).join(questions.select("question_id", F.col("account_id").alias("account")), "question_id")
    classified = classified.withColumns({c: F.when(F.col("trailing_months").isNull(), F.col(c)) for c in ("month_num", "year")})
    calendar = F.concat_ws("-", F.lpad(F.col("year").cast("string"), 4, "0"), F.lpad(F.col("month_num").cast("string"), 2, "0"))
    period = F.when(F.col("trailing_months").isNotNull(), F.concat(F.lit(LAST), F.least("trailing_months", "months"))).otherwise(
        F.coalesce(F.nullif(calendar, F.lit("")), F.lit(ALL_TIME)))
    asked = classified.alias("q").join(spans.alias("s"), F.col("q.account").eqNullSafe(F.col("s.account")), "left").select(
        "q.*", period.alias("period"))
    # Questions that ask the same are answered once.
    spec = ["account", "intent", "period"]
    specs = asked.where("intent <> 'unsupported'").select(*spec).distinct()

    def same(left: str, right: str, *columns: str) -> Column:
        return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])

    # Read by the rankings and the totals.
    found = checkpointed(specs.alias("s").join(period_sums(days, spans).alias("p"), same("s", "p", "account", "period")).select(
        "s.*", "service_name", "p.cost", "active"))
    totals = found.where("intent IN ('total', 'period')").groupBy(*spec).agg(F.sum("cost").alias("total"))
    dates = _with_periods(days.where("usage_date IS NOT NULL").select("account", "usage_date").distinct(), F.col("usage_date")).groupBy(
        "account", "period").agg(F.count("*").alias("n_dates"))

    # One ranking for every intent: frequency lists order by active days,
    # the others by cost; each keeps its own list length.
    frequent = F.col("intent") == "most_frequent"
    wanted = found.where("intent <> 'total'").where(F.when(frequent, F.col("active") > 0).otherwise(F.col("cost") > 0))
    order = [F.when(frequent, F.col("active")).desc_nulls_last(), F.when(~frequent, F.col("cost")).desc_nulls_last(), F.col("service_name").asc()]
    rank = F.row_number().over(Window.partitionBy(*spec).orderBy(*order)).cast("long")
    limit = F.when(F.col("intent") == "period", int(summary_top)).otherwise(int(top_n))
    ranked = wanted.withColumn("rank", rank).where(F.col("rank") <= max(summary_top, top_n)).where(F.col("rank") <= limit)

    answers = specs.alias("s").join(totals.alias("t"), same("s", "t", *spec), "left").join(
        dates.alias("d"), same("s", "d", "account", "period"), "left").join(ranked.alias("r"), same("s", "r", *spec), "left")
    intent, n_dates = F.col("s.intent"), F.coalesce("n_dates", F.lit(0).cast("long"))
    answers = answers.select(
        "s.*", "rank", "service_name", F.when(intent != "most_frequent", money(F.col("r.cost"))).alias("cost"),
        F.when(intent == "most_frequent", F.col("active")).alias("active_dates"),
        F.when(intent.isin("total", "period"), money(F.coalesce("total", F.lit(0).cast(SUM_MONEY)))).alias("total_cost"),
        F.when(intent == "period", n_dates).alias("n_dates"), F.when(intent == "most_frequent", n_dates).alias("dates_examined"))
    return asked.alias("q").join(answers.alias("a"), same("q", "a", *spec), "left").select(
        "question_id", "q.intent", "month_num", "year", "trailing_months", "rank", "service_name", "cost", "active_dates",
        "total_cost", "n_dates", "dates_examined")
