"""Mergeable aggregates that support partial aggregation.

A job defines its statistics once, as named measures. The same definition works for a plain
``groupBy``, a sliding window split across tasks, and a stream that merges each micro-batch into
stored results. Every measure ignores nulls and returns null for empty input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from onsetflow.functions import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class Measure:
    """An input column, its aggregate function, and a merge function for disjoint partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]

    def only(self, condition: Column) -> "Measure":
        """Return a copy of this measure restricted to rows that satisfy ``condition``."""
        return replace(self, value=when(condition, self.value))


Measures = Mapping[str, Measure]


def to_agg_columns(measures: Measures) -> list[Column]:
    """Convert measures to aliased aggregate expressions for ``agg``."""
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def total(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def count_measure() -> Measure:
    """Return a row count measure, which is null rather than 0 for empty input."""
    return total(lit(1).cast("long"))


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min, least)


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.max, greatest)


def mean_measures(values: Mapping[str, Column], suffix: str = "") -> dict[str, Measure]:
    """Return the sum and count measures that :func:`mean_of` uses to compute each mean."""
    measures = {}
    for name, value in values.items():
        measures[f"{name}_sum{suffix}"] = total(value)
        measures[f"{name}_count{suffix}"] = count_measure().only(value.isNotNull())
    return measures


def mean_of(name: str, suffix: str = "") -> Column:
    return try_divide(f"{name}_sum{suffix}", f"{name}_count{suffix}")


def moments(value: ColumnOrName) -> Measure:
    """Return a struct measure of count ``n``, ``sum`` and ``m2`` (sum of squared deviations).

    Unlike the other measures, its results can only be merged pairwise, not re-aggregated, so it
    is unsuitable for running or sliding windows.
    """
    return Measure(as_column(value), _aggregate_moments, _merge_moments)


def _moments_struct(n: Column, value_sum: Column, m2: Column) -> Column:
    return when(n > 0, struct(n.alias("n"), value_sum.alias("sum"), m2.alias("m2")))


def _aggregate_moments(value: ColumnOrName) -> Column:
    n = count(value)
    return _moments_struct(n, F.sum(value), var_pop(value) * n)


def _merge_moments(a: Column, b: Column) -> Column:
    # Use the Chan-Golub-LeVeque pairwise update to avoid catastrophic cancellation.
    n = a["n"] + b["n"]
    delta = a["sum"] / a["n"] - b["sum"] / b["n"]
    m2 = a["m2"] + b["m2"] + delta * delta * a["n"] * b["n"] / n
    return coalesce(_moments_struct(n, a["sum"] + b["sum"], m2), a, b)
