"""Prevent Spark from repeatedly evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a derived column's expression at every reference in a filter, so filtering
    on a parsed column repeats the parsing. Spark does not push such filters through a generator.
    """
    return explode(array(expr))
