"""Vital sign statistics per clock-aligned time bin. Bins without readings are omitted."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from onsetflow.codes import CELSIUS_ITEM, FAHRENHEIT_ITEM
from onsetflow.functions.measures import Measures, to_agg_columns
from onsetflow.functions.times import (
    DAY,
    MINUTE,
    boundaries_crossed,
    bin_end_within_hour,
    floor_within_hour,
    window_start,
)
from onsetflow.operators.partitions import task_count
from onsetflow.operators.series import (
    STATISTICS,
    summary_measures,
    with_delta,
    with_statistics,
)
from onsetflow.plans.features.readings import LOOKBACK_HOURS, join_within_lookback

BIN_MINUTES = 15
BIN_KEYS = ("stay_id", "vital", "bin_start")
FEATURES = (*STATISTICS, "slope", "prev_last_val", "delta_last")

# Time range of a binned series that a single task sorts: at most a few thousand rows.
BINS_SLICE = 30 * DAY

_SORTED_ROWS_PER_TASK = 1_500_000
_WIDE_FEATURES = {
    "min": "min_val",
    "max": "max_val",
    "mean": "mean_val",
    "std": "std_val",
    "slope": "slope",
    "delta": "delta_last",
}
_PLAUSIBLE_CELSIUS = (25, 45)
_PLAUSIBLE_FAHRENHEIT = (77, 113)


def reading_measures() -> Measures:
    """Return the mergeable aggregates that summarize a bin's readings."""
    return summary_measures("charttime", "valuenum")


def aggregate_lookback_bins(
    anchors: DataFrame,
    readings: DataFrame,
    anchor: str,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Aggregate :func:`reading_measures` per anchor row, vital and bin.

    Bins restart at every clock hour.
    """
    bin_start = floor_within_hour("charttime", bin_minutes * MINUTE).alias("bin_start")
    return (
        join_within_lookback(readings, anchors, anchor, lookback_hours)
        .groupBy(*anchors.columns, "vital", bin_start)
        .agg(*to_agg_columns(reading_measures()))
    )


def with_features(
    summaries: DataFrame, anchor: str, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Add :data:`FEATURES`, ``bin_end`` and ``minutes_from_anchor`` to lookback summaries.

    ``minutes_from_anchor`` is the offset of the bin's last reading and is never positive.
    """
    bin_stats = with_statistics(summaries, boundaries_crossed)
    return with_delta(bin_stats, ["stay_id", anchor, "vital"]).withColumns(
        {
            "bin_end": bin_end_within_hour("bin_start", bin_minutes * MINUTE),
            "minutes_from_anchor": boundaries_crossed(anchor, "last.time", MINUTE),
        }
    )


def as_positive_samples(features: DataFrame) -> DataFrame:
    """Project onset-anchored features to the output schema, with ``label`` set to 1."""
    return features.select(
        *BIN_KEYS,
        "bin_end",
        col("minutes_from_anchor").alias("minutes_from_onset"),
        *FEATURES,
        lit(1).alias("label"),
    )


def compute_vital_features(
    onsets: DataFrame,
    readings: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Compute statistics, slope and delta per stay, vital and bin in the onset lookback window."""
    summaries = aggregate_lookback_bins(
        onsets, readings, "onset_time", lookback_hours, bin_minutes
    )
    return as_positive_samples(with_features(summaries, "onset_time", bin_minutes))


def pivot_vital_features(features: DataFrame, vitals: Iterable[str]) -> DataFrame:
    """Pivot features to one row per stay and bin, with six columns per vital."""
    vital_conditions = {vital: col("vital") == vital for vital in vitals}
    feature_cols = {suffix: col(name) for suffix, name in _WIDE_FEATURES.items()}
    return features.groupBy("stay_id", "bin_start").agg(
        *(
            F.max(when(condition, feature_col)).alias(f"{vital}_{suffix}")
            for vital, condition in vital_conditions.items()
            for suffix, feature_col in feature_cols.items()
        )
    )


def aggregate_stay_bins(readings: DataFrame, bin_sizes: Sequence[int]) -> DataFrame:
    """Compute statistics and slope over whole stays for each bin size in minutes, in one shuffle.

    Finding a bin's first and last reading requires a sort. To bound the rows sorted per task, the
    readings are counted first, then repartitioned by stay, vital and a time span that no bin crosses.
    """
    n_rows_to_sort = readings.count() * len(bin_sizes)
    n_partitions = task_count(
        readings.sparkSession, n_rows_to_sort, _SORTED_ROWS_PER_TASK
    )
    span_start = window_start("charttime", math.lcm(*bin_sizes) * MINUTE)
    readings = readings.withColumn("_span", span_start).repartition(
        n_partitions, "stay_id", "vital", "_span"
    )
    bin_size_by_col = {f"bin_{minutes}": minutes for minutes in bin_sizes}
    for name, minutes in bin_size_by_col.items():
        start = window_start("charttime", minutes * MINUTE).alias("bin_start")
        readings = readings.withColumn(
            name, struct(start, lit(minutes).alias("bin_minutes"))
        )
    summaries = (
        readings.select("*", inline(array(*bin_size_by_col)))
        .groupBy("bin_start", "stay_id", "vital", "bin_minutes", "_span")
        .agg(*to_agg_columns(reading_measures()))
    )
    bin_stats = with_statistics(summaries, boundaries_crossed)
    return bin_stats.select("bin_minutes", *BIN_KEYS, *STATISTICS, "slope")


def to_celsius() -> Column:
    """Convert ``valuenum`` to Celsius for the Fahrenheit item, leaving other items unchanged."""
    value = col("valuenum")
    return when(col("itemid") == FAHRENHEIT_ITEM, (value - 32) / 1.8).otherwise(value)


def compute_celsius_features(
    onsets: DataFrame,
    chart_events: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Compute temperature statistics in Celsius per stay and bin in the onset lookback window.

    Values outside the plausible range for their item's unit are dropped.
    """
    value = col("valuenum")
    is_fahrenheit = col("itemid") == FAHRENHEIT_ITEM
    is_plausible = (is_fahrenheit & value.between(*_PLAUSIBLE_FAHRENHEIT)) | (
        (col("itemid") == CELSIUS_ITEM) & value.between(*_PLAUSIBLE_CELSIUS)
    )
    celsius = to_celsius()
    bin_start = floor_within_hour("charttime", bin_minutes * MINUTE).alias("bin_start")
    return (
        join_within_lookback(
            chart_events.filter(is_plausible), onsets, "onset_time", lookback_hours
        )
        .groupBy("stay_id", bin_start)
        .agg(
            F.min(celsius).alias("min_val"),
            F.max(celsius).alias("max_val"),
            avg(celsius).alias("mean_val"),
            count("*").alias("count_val"),
            count_if(is_fahrenheit).alias("n_converted"),
        )
    )
