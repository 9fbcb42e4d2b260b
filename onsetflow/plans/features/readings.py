"""Extract vital-sign readings from chart events and select those within a lookback window."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    when,
    zeroifnull,
)

from onsetflow.codes import VITAL_ITEMS, VitalItems
from onsetflow.functions.measures import Measures, max_measure, count_measure
from onsetflow.functions.times import HOUR, SECOND, elapsed, shift
from onsetflow.operators.joins import range_join, lookup_join, compute_per_distinct_key
from onsetflow.operators.ordered import with_preceding_aggregates
from onsetflow.operators.sliding import aggregate_window

LOOKBACK_HOURS = 12

# Range joins between readings and anchors split each stay across tasks in buckets of this size.
RANGE_JOIN_BUCKET_SIZE = 12 * HOUR


def get_vital_readings(chart: DataFrame, items: VitalItems = VITAL_ITEMS) -> DataFrame:
    """Filter chart events to numeric readings of ``items`` and add a ``vital`` name column.

    Values are neither range-checked nor converted, so the default temperature mixes two units.
    An item listed under several vitals is assigned to the first.
    """
    item_id = col("itemid")
    vital = coalesce(
        *(when(item_id.isin(*codes), name) for name, codes in items.items())
    )
    # Filter on item codes rather than the derived name to allow Parquet predicate pushdown.
    is_vital_reading = item_id.isin(*chain.from_iterable(items.values())) & isnotnull(
        "valuenum"
    )
    return chart.filter(is_vital_reading).withColumn("vital", vital)


def vital_values(items: VitalItems) -> dict[str, Column]:
    """Map each vital to a column that is ``valuenum`` for its readings and null otherwise."""
    item_id = col("itemid")
    value = col("valuenum")
    return {name: when(item_id.isin(*codes), value) for name, codes in items.items()}


def join_within_lookback(
    readings: DataFrame,
    anchors: DataFrame,
    anchor_col: str,
    hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Range join each anchor to its stay's readings in the preceding ``hours``, inclusive."""
    return range_join(
        readings,
        anchors,
        ["stay_id"],
        time="charttime",
        start=shift(anchor_col, -hours * HOUR),
        end=anchor_col,
        block=RANGE_JOIN_BUCKET_SIZE,
        sparse=True,
    )


def compute_per_stay_time(
    points: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to distinct ``(stay_id, t)`` pairs and join the result to ``points``."""
    return compute_per_distinct_key(points, ["stay_id", "t"], transform)


def with_trailing_aggregates(
    points: DataFrame,
    events: DataFrame,
    measures: Measures,
    hours: int = LOOKBACK_HOURS,
    reduced: bool = False,
) -> DataFrame:
    """Add ``measures`` aggregated over the stay's events in the trailing ``hours`` up to ``t``."""
    window_kwargs = {"at": "t", "time": "charttime", "before": hours * HOUR}
    return aggregate_window(
        points, events, ["stay_id"], measures, **window_kwargs, reduced=reduced
    )


def get_observed_spans(readings: DataFrame) -> DataFrame:
    """Return each stay's first and last reading times as ``first_time`` and ``last_time``."""
    return readings.groupBy("stay_id").agg(
        F.min("charttime").alias("first_time"), F.max("charttime").alias("last_time")
    )


def compute_lookback_bounds(
    onsets: DataFrame, readings: DataFrame, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return the desired and actual lookback start for each onset whose stay has readings."""
    desired_start = shift("onset_time", -hours * HOUR)
    in_lookback = col("charttime").between(desired_start, col("onset_time"))
    return (
        lookup_join(readings, onsets, ["stay_id"], "inner")
        .groupBy("stay_id", "onset_time")
        .agg(
            F.min("charttime").alias("first_data_time"),
            count_if(in_lookback).alias("n_readings"),
        )
        .select(
            "stay_id",
            "onset_time",
            "first_data_time",
            desired_start.alias("desired_start"),
            greatest(desired_start, "first_data_time").alias("actual_start"),
            "n_readings",
        )
    )


def build_irregular_series(
    onsets: DataFrame, readings: DataFrame, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return pre-onset readings with a sequence number and the time since the previous reading."""
    lookback_df = join_within_lookback(readings, onsets, "onset_time", hours).select(
        "stay_id", "vital", "charttime", "valuenum", "onset_time"
    )
    measures = {"n_earlier": count_measure(), "previous_time": max_measure("charttime")}
    return with_preceding_aggregates(
        lookback_df, ["stay_id", "vital"], ["charttime", "valuenum"], measures
    ).select(
        "stay_id",
        "vital",
        (zeroifnull("n_earlier") + 1).alias("seq"),
        "charttime",
        "valuenum",
        elapsed("charttime", "onset_time", SECOND).alias("seconds_before_onset"),
        elapsed("previous_time", "charttime", SECOND).alias("seconds_since_previous"),
    )
