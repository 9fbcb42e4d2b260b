"""Chart profiling: value quantiles and coverage per item, sampling gaps and delays per vital.

Rows are heavily skewed toward a few items, so per-item statistics use mergeable sketches of
bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile,
    percentile_approx,
    when,
    xxhash64,
)

from onsetflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    boundaries_crossed,
    elapsed,
    window_start,
)
from onsetflow.operators.ordered import with_previous_row
from onsetflow.plans.features.bins import BIN_MINUTES

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _approx_quantiles(value_col: str, percents: Sequence[int]) -> list[Column]:
    """Return one aggregate column per percentile. Spark computes the shared sketch once."""
    quantiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]


def compute_value_quantiles(chart: DataFrame) -> DataFrame:
    """Compute the exact value count, min and max, and five approximate percentiles per item."""
    return (
        chart.filter(isnotnull("valuenum"))
        .groupBy("itemid")
        .agg(
            count("*").alias("n_values"),
            F.min("valuenum").alias("min_val"),
            *_approx_quantiles("valuenum", (1, 25, 50, 75, 99)),
            F.max("valuenum").alias("max_val"),
        )
    )


def estimate_coverage(chart: DataFrame) -> DataFrame:
    """Count rows per item and estimate the distinct stays and stay-hours with a non-null value."""

    def approx_distinct(key: Column) -> Column:
        sketch = hll_sketch_agg(when(isnotnull("valuenum"), key), _SKETCH_BITS)
        return hll_sketch_estimate(sketch)

    hourly = chart.withColumn("hour", window_start("charttime", HOUR))
    return hourly.groupBy("itemid").agg(
        count("*").alias("n_rows"),
        count("valuenum").alias("n_numeric"),
        approx_distinct(col("stay_id")).alias("approx_stays"),
        approx_distinct(xxhash64("stay_id", "hour")).alias("approx_stay_hours"),
    )


def profile_storage_delays(readings: DataFrame) -> DataFrame:
    """Summarize the delay in minutes from ``charttime`` to ``storetime`` for each vital."""
    delay = col("delay")
    return (
        readings.filter(isnotnull("storetime"))
        .select("vital", elapsed("charttime", "storetime", MINUTE).alias("delay"))
        .groupBy("vital")
        .agg(
            count("*").alias("n_delays"),
            count_if(delay > HOUR / MINUTE).alias("n_over_1h"),
            count_if(delay > DAY / MINUTE).alias("n_over_24h"),
            *_approx_quantiles("delay", (50, 90, 99)),
        )
    )


def compute_sampling_gaps(
    readings: DataFrame, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Compute sampling gaps and bin coverage per stay and vital.

    Gaps are the minutes between distinct reading times. Coverage is the fraction of non-empty bins.
    """
    keys = ["stay_id", "vital"]
    bin_size = bin_minutes * MINUTE
    times = with_previous_row(
        readings.select(*keys, "charttime").distinct(), keys, "charttime"
    )
    previous_time = col("previous.charttime")
    gap_counts = times.groupBy(
        *keys, elapsed(previous_time, "charttime", MINUTE).alias("gap")
    ).agg(
        count("*").alias("n"),
        count_if(boundaries_crossed(previous_time, "charttime", bin_size) > 0).alias(
            "n_new_bins"
        ),
        F.min("charttime").alias("first_time"),
        F.max("charttime").alias("last_time"),
    )
    n_bins = boundaries_crossed(F.min("first_time"), F.max("last_time"), bin_size) + 1
    # The exact percentile buffers every distinct gap. Gaps sum to the length of the stay, so the
    # distinct count grows only with the square root of that length, regardless of sampling rate.
    return gap_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_times"),
        percentile("gap", 0.5, col("n")).alias("median_gap"),
        F.max("gap").alias("max_gap"),
        ((F.sum("n_new_bins") + 1) / n_bins).alias("coverage"),
    )
