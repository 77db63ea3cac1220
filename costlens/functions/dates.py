"""Date labels and lenient date parsing of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.labels import NO_DATE

# Text layouts accepted as dates in billing exports, with the regular
# expression that must match before the strict parse is tried.
ISO_DAY = (r"^\d{4}-\d{2}-\d{2}([T ].*)?$", "yyyy-MM-dd", 10)
DAY_FIRST = (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy", None)
MONTH_FIRST = (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy", None)
ISO_MONTH = (r"^\d{4}-\d{2}$", "yyyy-MM", None)
MONTH_YEAR = (r"^\d{2}/\d{4}$", "MM/yyyy", None)


def month_label(usage_date: Column) -> Column:
    """'yyyy-MM' label of a date, or the no-date label for null."""
    return F.coalesce(F.date_format(usage_date, "yyyy-MM"), F.lit(NO_DATE))


def month_start(usage_date: Column) -> Column:
    return F.trunc(usage_date, "month")


def _one_layout(text: Column, layout) -> Column:
    pattern, fmt, prefix = layout
    body = F.substring(text, 1, prefix) if prefix else text
    return F.when(text.rlike(pattern), F.try_to_date(body, fmt))


def parse_date_text(text: Column, layouts=(ISO_DAY, DAY_FIRST)) -> Column:
    """First layout that reads ``text`` as a valid calendar date, else null."""
    cleaned = F.trim(text)
    return F.coalesce(*[_one_layout(cleaned, layout) for layout in layouts])


def is_date_text(text: Column) -> Column:
    """True when a cell holds a calendar date in any accepted layout."""
    return parse_date_text(text, (ISO_DAY, DAY_FIRST, MONTH_FIRST, ISO_MONTH)).isNotNull()
