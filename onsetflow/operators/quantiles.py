"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, median, percentile_approx

from onsetflow.functions.numeric import clip
from onsetflow.operators.joins import lookup_join
from onsetflow.sources.scratch import materialize

_SKETCH_ACCURACY = 100_000
_RANK_MARGIN = 5 / _SKETCH_ACCURACY


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key as ``output_col``, plus ``extra_aggs``.

    Spark's ``median`` gathers a group's distinct values in one task. Here a quantile sketch first
    finds bounds that are guaranteed to contain the median. Clipping to them preserves the median
    and leaves only about one value in ten thousand distinct.
    """
    df = materialize(df)
    quantiles = [0.5 - _RANK_MARGIN, 0.5 + _RANK_MARGIN]
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("_bracket")
    )
    clipped = clip(value_col, col("_bracket")[0], col("_bracket")[1])
    return (
        lookup_join(df, bounds_df, keys)
        .groupBy(*keys)
        .agg(*extra_aggs, median(clipped).alias(output_col))
    )
