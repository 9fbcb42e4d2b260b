"""Helpers for numeric column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import exp, isnotnull, lit, log, when, zeroifnull

from onsetflow.functions import ColumnOrName, as_column


def clip(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Sum the non-null values in each row, returning 0 if there are none."""
    return reduce(add, map(zeroifnull, values), lit(0))


def count_non_null(values: Iterable[ColumnOrName]) -> Column:
    """Count the non-null values in each row."""
    return reduce(add, (flag(isnotnull(value)) for value in values), lit(0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
