"""Source fusion for signals with a preferred (arterial) and a fallback (cuff) source.

The two sources are never averaged: if a bin has any plausible arterial reading, all of its cuff
readings are excluded.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from onsetflow.functions.measures import (
    Measures,
    to_agg_columns,
    max_measure,
    min_measure,
    count_measure,
    total,
)
from onsetflow.functions.times import MINUTE, elapsed_whole, window_start
from onsetflow.operators.joins import join_settings
from onsetflow.operators.ordered import with_previous_row
from onsetflow.operators.series import (
    STATISTICS,
    measures_per_source,
    sample,
    with_preferred_source,
    with_delta,
    with_statistics,
)
from onsetflow.plans.features.bins import BIN_MINUTES, BINS_SLICE, reading_measures
from onsetflow.plans.features.readings import LOOKBACK_HOURS, join_within_lookback
from onsetflow.sources.inputs import create_literal_df
from onsetflow.sources.schemas import SCHEMAS

# Ordered by priority; ``vital_source_type`` is the 1-based index into this tuple.
ARTERIAL, CUFF = SOURCES = ("arterial", "cuff")


@dataclass(frozen=True)
class Signal:
    """A row of the ``signal_specs`` table. Either item list may be empty."""

    signal_name: str
    arterial_items: Sequence[int]
    cuff_items: Sequence[int]
    max_value: float
    min_value: float = 0


SYSTOLIC_PRESSURE = Signal("sbp", (220050,), (220179,), max_value=300)
MEAN_PRESSURE = Signal("map", (220052, 225312), (220181,), max_value=250)


def create_signal_specs(spark: SparkSession, *signals: Signal) -> DataFrame:
    """Create a DataFrame with the ``signal_specs`` schema from the given signals."""
    return create_literal_df(spark, map(asdict, signals), SCHEMAS["signal_specs"])


def join_signal_specs(chart_events: DataFrame, specs: DataFrame) -> DataFrame:
    """Join chart events to signal specs on ``itemid``, adding ``source`` and the valid range.

    Returns one row per event and matching signal. An item in both of a signal's lists is treated
    as arterial.
    """
    exploded_specs = specs.withColumn(
        "itemid", explode(array_union("arterial_items", "cuff_items"))
    )
    source = when(array_contains("arterial_items", col("itemid")), ARTERIAL).otherwise(
        CUFF
    )
    item_lookup = exploded_specs.select(
        "itemid", "signal_name", source.alias("source"), "min_value", "max_value"
    )
    return join_settings(chart_events, item_lookup, "itemid")


def is_plausible() -> Column:
    """Check whether a reading from :func:`join_signal_specs` is within its signal's valid range."""
    return col("valuenum").between(col("min_value"), col("max_value"))


def get_signal_readings(
    chart_events: DataFrame, specs: DataFrame, bin_minutes: int
) -> DataFrame:
    """Return the plausible readings from :func:`join_signal_specs` with their ``bin_start``.

    Out-of-range values are dropped, not clipped.
    """
    valid_readings = join_signal_specs(chart_events, specs).filter(is_plausible())
    return valid_readings.withColumn(
        "bin_start", window_start("charttime", bin_minutes * MINUTE)
    )


def split_measures_by_source(measures: Measures) -> Measures:
    """Split each measure into arterial and cuff aggregates for use with :func:`fuse_sources`."""
    return measures_per_source(measures, "source", SOURCES)


def fuse_sources(bins: DataFrame, measures: Measures) -> DataFrame:
    """Select each bin's preferred source from its :func:`split_measures_by_source` aggregates."""
    return with_preferred_source(bins, measures, SOURCES, "vital_source_type")


def level_measures() -> Measures:
    """Return lightweight bin aggregates, omitting those needed for standard deviation and slope."""
    return {
        "count_val": count_measure(),
        "sum_val": total("valuenum"),
        "min_val": min_measure("valuenum"),
        "max_val": max_measure("valuenum"),
        "last": max_measure(sample("charttime", "valuenum")),
    }


def compute_fused_levels(bins: DataFrame) -> DataFrame:
    """Fuse each bin's per-source :func:`level_measures`, and add ``mean_val`` and ``last_val``."""
    return fuse_sources(bins, level_measures()).withColumns(
        {"mean_val": col("sum_val") / col("count_val"), "last_val": col("last.value")}
    )


def compute_fused_features(
    onsets: DataFrame,
    chart_events: DataFrame,
    specs: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Compute statistics, slope and delta per signal, stay and bin in the onset lookback window.

    Deltas are computed across gaps and source changes. Unlike in the per-vital features,
    ``minutes_from_onset`` is the time from the bin's last reading to onset and is never negative.
    """
    series_keys = ["signal_name", "stay_id"]
    readings = get_signal_readings(chart_events, specs, bin_minutes)
    measures = reading_measures()
    bins = (
        join_within_lookback(readings, onsets, "onset_time", lookback_hours)
        .groupBy("bin_start", *series_keys, "onset_time")
        .agg(*to_agg_columns(split_measures_by_source(measures)))
    )
    return with_delta(
        with_statistics(fuse_sources(bins, measures), elapsed_whole), series_keys
    ).select(
        *series_keys,
        "bin_start",
        *STATISTICS,
        "slope",
        elapsed_whole("last.time", "onset_time", MINUTE).alias("minutes_from_onset"),
        "vital_source_type",
        "prev_last_val",
        "delta_last",
        lit(1).alias("label"),
    )


def compute_stay_fused_levels(
    chart_events: DataFrame, specs: DataFrame, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Compute fused signal levels over whole stays, with the delta from the previous bin."""
    series_keys = ["stay_id", "signal_name"]
    bins = (
        get_signal_readings(chart_events, specs, bin_minutes)
        .groupBy("bin_start", *series_keys)
        .agg(*to_agg_columns(split_measures_by_source(level_measures())))
    )
    excluded_cuff_count = when(isnotnull("arterial_count_val"), col("cuff_count_val"))
    fused_bins = compute_fused_levels(bins).select(
        "signal_name",
        "stay_id",
        "bin_start",
        "vital_source_type",
        "count_val",
        "mean_val",
        "last_val",
        zeroifnull(excluded_cuff_count).alias("n_displaced"),
    )
    bins_with_previous = with_previous_row(
        fused_bins, series_keys, "bin_start", BINS_SLICE
    )
    delta = col("last_val") - col("previous.last_val")
    return bins_with_previous.select(*fused_bins.columns, delta.alias("delta_last"))
