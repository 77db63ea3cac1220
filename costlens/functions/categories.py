"""Service categorization by ordered substring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.labels import CATEGORY_RULES, OTHER_CATEGORY


def service_category(service: Column, rules=CATEGORY_RULES, default: str = OTHER_CATEGORY) -> Column:
    """Category of a service name: the first rule with a substring of the lower-cased name.

    A chain of native ``contains`` tests, evaluated in rule order, so no
    Python runs per row. The provider plays no part.
    """
    name = F.lower(service)
    expr = None
    for category, words in rules:
        test = None
        for word in words:
            hit = name.contains(word)
            test = hit if test is None else test | hit
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
