"""Forecast a patient's peak SOFA score for each day of the forecast horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from onsetflow.codes import ORGANS
from onsetflow.functions.measures import max_measure
from onsetflow.functions.times import DAY, MICROSECOND, interval, shift
from onsetflow.models.ridge import fit_ridge, linear_prediction
from onsetflow.models.weights import read_weights, weights_table
from onsetflow.operators.sliding import aggregate_covering_intervals
from onsetflow.plans.datasets.labels import TRAIN, with_split
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Table

_MAX_SCORE = 4.0 * len(ORGANS)
# Each stay yields dozens of correlated points, so the penalty is higher than for the classifiers.
_RIDGE_PENALTY = 1000.0


def with_peak_scores(points: DataFrame, sofa: DataFrame, days: int) -> DataFrame:
    """Add a ``peaks`` array: the maximum score that ends in each day after ``t``, or null."""
    point_days = points.withColumn("day_no", explode(sequence(lit(1), lit(days))))
    peaks = aggregate_covering_intervals(
        point_days,
        sofa,
        ["stay_id"],
        {"peak": max_measure("sofa_24hours")},
        at=col("t") + interval(DAY) * col("day_no"),
        start="endtime",
        end=shift("endtime", DAY - MICROSECOND),
        block=DAY,
    )
    daily_peaks = (
        F.max(when(col("day_no") == day + 1, col("peak"))) for day in range(days)
    )
    return peaks.groupBy(*points.columns).agg(array(*daily_peaks).alias("peaks"))


def fit_and_forecast(
    examples: DataFrame, feature_cols: Sequence[str], days: int, model_table: Table
) -> DataFrame:
    """Fit and save a ridge model per day on the training split, then forecast for all splits."""
    features = array(*(col(name).cast("double") for name in feature_cols)).alias(
        "inputs"
    )
    examples = materialize(
        with_split(examples).select("point_id", "split", "peaks", features)
    )
    peaks = [col("peaks")[day] for day in range(days)]
    train_df = examples.filter(col("split") == TRAIN)
    weights = fit_ridge(
        train_df, col("inputs"), len(feature_cols), peaks, _RIDGE_PENALTY
    )
    saved_weights = read_weights(
        model_table.replace(weights_table(examples.sparkSession, {"by_day": weights}))
    )
    forecasts = (
        struct(
            lit(day + 1).alias("day_no"),
            "split",
            peaks[day].alias("peak_score"),
            linear_prediction(col("inputs"), coefficients).alias("forecast"),
        )
        for day, coefficients in enumerate(saved_weights["by_day"])
    )
    clipped_forecast = least(greatest("forecast", lit(0.0)), lit(_MAX_SCORE))
    daily_forecasts = examples.select("point_id", inline(array(*forecasts)))
    return daily_forecasts.withColumn("forecast", clipped_forecast)
