"""Money and percent arithmetic.

Costs are ``DECIMAL(28,10)`` and their sums ``DECIMAL(38,10)``, so totals do
not depend on how rows are partitioned. Rounding happens once, at output,
half up; ratios are computed in double from the exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 10)
SUM_MONEY = DecimalType(38, 10)
ROUNDED_MONEY = DecimalType(38, 2)


def money(col: Column | str) -> Column:
    """Round an exact amount half up to cents, typed DECIMAL(38,2)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 2).cast(ROUNDED_MONEY)


def round2(col: Column) -> Column:
    """Round a double half up to 2 decimals."""
    return F.round(col.cast("double"), 2)


def share_pct(part: Column, whole: Column) -> Column:
    """Unrounded ``part / whole * 100`` in double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def percent(part: Column, whole: Column, positive_only: bool = False) -> Column:
    """Percent of a total, rounded half up to 2 decimals.

    Gives 0 when the total is 0 (or not positive, with ``positive_only``).
    """
    ok = whole > 0 if positive_only else whole != 0
    return F.when(ok, round2(share_pct(part, whole))).otherwise(F.lit(0.0))
