"""Prediction point features, using only events charted at or before the point's time ``t``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, try_divide, zeroifnull

from onsetflow.codes import VITAL_ITEMS, VitalItems
from onsetflow.functions.measures import (
    max_measure,
    min_measure,
    mean_measures,
    mean_of,
    count_measure,
    total,
)
from onsetflow.functions.numeric import count_non_null
from onsetflow.functions.times import HOUR
from onsetflow.operators.series import measures_per_source
from onsetflow.operators.sliding import aggregate_lookback_windows, with_latest
from onsetflow.plans.features.readings import (
    LOOKBACK_HOURS,
    compute_per_stay_time,
    get_vital_readings,
    vital_values,
    with_trailing_aggregates,
)
from onsetflow.plans.features.trends import TREND_ITEMS, TRENDS, change, trend_measures
from onsetflow.plans.notes.pooling import with_mean_embedding


def compute_trailing_summaries(
    points: DataFrame,
    chart_events: DataFrame,
    window_hours: Sequence[int],
    items: VitalItems = VITAL_ITEMS,
) -> DataFrame:
    """Compute count and mean per point, vital and window, plus min/max for the longest window."""
    window_hours = sorted(set(window_hours))
    max_hours = window_hours[-1]
    base_measures = {"count": count_measure(), "sum": total("valuenum")}
    min_max_measures = {"min": min_measure("valuenum"), "max": max_measure("valuenum")}
    summaries = aggregate_lookback_windows(
        points.select("stay_id", "t").distinct(),
        get_vital_readings(chart_events, items),
        ["stay_id"],
        dict.fromkeys(window_hours, base_measures)
        | {max_hours: base_measures | min_max_measures},
        by="vital",
        at="t",
        time="charttime",
        value="valuenum",
        unit=HOUR,
    )
    return points.join(summaries, ["stay_id", "t"]).select(
        "point_id",
        "vital",
        *(
            zeroifnull(f"count_{hours}").alias(f"count_{hours}h")
            for hours in window_hours
        ),
        *(
            try_divide(f"sum_{hours}", f"count_{hours}").alias(f"mean_{hours}h")
            for hours in window_hours
        ),
        *(
            col(f"{name}_{max_hours}").alias(f"{name}_{max_hours}h")
            for name in min_max_measures
        ),
    )


def with_latest_vitals(
    points: DataFrame,
    chart_events: DataFrame,
    items: VitalItems = VITAL_ITEMS,
    hours: int = LOOKBACK_HOURS,
    as_known: bool = False,
) -> DataFrame:
    """Add each vital's latest value in the last ``hours`` and the non-null count ``n_vitals``.

    If ``as_known`` is set, readings stored after ``t`` are excluded for point-in-time
    correctness: they would not have been available to a live system.
    """
    add_latest_values = partial(
        with_latest,
        events=get_vital_readings(chart_events, items),
        keys=["stay_id"],
        values=vital_values(items),
        at="t",
        time="charttime",
        within=hours * HOUR,
        arrival="storetime" if as_known else None,
    )
    return compute_per_stay_time(points, add_latest_values).withColumn(
        "n_vitals", count_non_null(items)
    )


def with_multimodal_means(
    points: DataFrame, chart_events: DataFrame, notes: DataFrame
) -> DataFrame:
    """Add ``vital_means`` (one per vital) and the mean ``note_embedding`` over the lookback."""

    def add_means(stay_times: DataFrame) -> DataFrame:
        measures = mean_measures(vital_values(VITAL_ITEMS))
        vitals = with_trailing_aggregates(
            stay_times, get_vital_readings(chart_events), measures
        ).select(
            *stay_times.columns, array(*map(mean_of, VITAL_ITEMS)).alias("vital_means")
        )
        return with_mean_embedding(vitals, notes)

    return compute_per_stay_time(points, add_means)


def compute_trend_flags(
    points: DataFrame, chart_events: DataFrame, hours: int
) -> DataFrame:
    """Compute each tracked vital's change in the last ``hours`` per point and flag deterioration."""
    measures = measures_per_source(trend_measures(), "vital", TREND_ITEMS)
    readings = get_vital_readings(chart_events, TREND_ITEMS)
    first_last_readings = compute_per_stay_time(
        points,
        lambda stay_times: with_trailing_aggregates(
            stay_times, readings, measures, hours
        ),
    )
    changes = {
        trend: change(f"{trend.vital}_first", f"{trend.vital}_last") for trend in TRENDS
    }
    return first_last_readings.select(
        "point_id",
        *(delta.alias(f"{trend.vital}_change") for trend, delta in changes.items()),
        *(
            trend.is_worrying(delta).alias(trend.name)
            for trend, delta in changes.items()
        ),
    )
