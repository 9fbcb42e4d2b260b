"""Summary statistics and priority-based source selection for binned time series."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    sqrt,
    struct,
    try_divide,
    when,
)

from onsetflow.functions import ColumnOrName, as_column
from onsetflow.functions.measures import Measures, max_measure, min_measure, moments
from onsetflow.functions.times import SECOND

STATISTICS = (
    "min_val",
    "max_val",
    "mean_val",
    "std_val",
    "count_val",
    "first_val",
    "last_val",
)

TimeDifference = Callable[[ColumnOrName, ColumnOrName, timedelta], Column]


def sample(time: ColumnOrName, value: ColumnOrName) -> Column:
    """Build a struct of ``time`` and ``value`` that sorts by time and then by value."""
    return struct(as_column(time).alias("time"), as_column(value).alias("value"))


def summary_measures(time: ColumnOrName, value: ColumnOrName) -> Measures:
    """Return the measures of a bin's non-null values that :func:`with_statistics` requires."""
    return {
        "min_val": min_measure(value),
        "max_val": max_measure(value),
        "moments": moments(value),
        "first": min_measure(sample(time, value)),
        "last": max_measure(sample(time, value)),
    }


def with_statistics(summary_df: DataFrame, time_diff: TimeDifference) -> DataFrame:
    """Add :data:`STATISTICS` and ``slope``, the change per second from first to last sample.

    ``time_diff`` computes the elapsed seconds. The slope is null if it returns zero, and the
    sample standard deviation is null for a single value.
    """
    n = col("moments.n")
    first = col("first.value")
    last = col("last.value")
    return summary_df.withColumns(
        {
            "mean_val": col("moments.sum") / n,
            "std_val": sqrt(try_divide("moments.m2", n - 1)),
            "count_val": n,
            "first_val": first,
            "last_val": last,
            "slope": try_divide(
                last - first, time_diff("first.time", "last.time", SECOND)
            ),
        }
    )


def with_delta(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev_last_val``, the last value of the previous non-empty bin, and ``delta_last``.

    All bins of a series go to one task, so use this only for short series bounded by a lookback.
    """
    prev_last_val = lag("last_val").over(Window.partitionBy(*keys).orderBy("bin_start"))
    return bins_df.withColumn("prev_last_val", prev_last_val).withColumn(
        "delta_last", col("last_val") - col("prev_last_val")
    )


def measures_per_source(
    measures: Measures, source_col: ColumnOrName, sources: Iterable[str]
) -> Measures:
    """Return a filtered copy of each measure for every source, named ``<source>_<measure>``."""
    conditions = {source: as_column(source_col) == source for source in sources}
    return {
        f"{source}_{name}": measure.only(condition)
        for source, condition in conditions.items()
        for name, measure in measures.items()
    }


def with_preferred_source(
    bins_df: DataFrame, measures: Measures, sources: Sequence[str], rank_col: str
) -> DataFrame:
    """Coalesce :func:`measures_per_source` columns, using the first of ``sources`` that has rows.

    ``rank_col`` holds the 1-based position of the selected source. The measured values must not
    be null, so that a source has either all of its measures or none.
    """
    preferred_cols = {
        name: coalesce(*(f"{source}_{name}" for source in sources)) for name in measures
    }
    non_null_measure = next(iter(measures))
    ranks = (
        when(isnotnull(f"{source}_{non_null_measure}"), rank)
        for rank, source in enumerate(sources, start=1)
    )
    return bins_df.withColumns({**preferred_cols, rank_col: coalesce(*ranks)})
