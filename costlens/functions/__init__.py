"""Column expressions used across operators: money, dates, text and categories.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from costlens.functions.categories import service_category
from costlens.functions.dates import month_label, month_start, parse_date_text, is_date_text
from costlens.functions.money import money, percent, round2, share_pct, MONEY, SUM_MONEY

__all__ = [
    "MONEY", "SUM_MONEY", "money", "percent", "round2", "share_pct", "service_category", "month_label", "month_start",
    "parse_date_text", "is_date_text",
]
