"""Merge late-arriving readings into stored features without rescanning chart events.

Each stored row holds the bin's mergeable partial aggregates alongside its features.
"""

from pyspark.sql import DataFrame

from onsetflow.operators.changes import merge_and_recompute
from onsetflow.plans.features.bins import (
    BIN_KEYS,
    BIN_MINUTES,
    aggregate_lookback_bins,
    reading_measures,
    with_features,
)
from onsetflow.plans.features.readings import LOOKBACK_HOURS
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Table


def build_mergeable_features(
    onsets: DataFrame,
    readings: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Build the initial load of the feature table that :func:`merge_readings` updates."""
    bin_aggregates = aggregate_lookback_bins(
        onsets, readings, "onset_time", lookback_hours, bin_minutes
    )
    return with_features(bin_aggregates, "onset_time", bin_minutes)


def merge_readings(
    feature_table: Table,
    onsets: DataFrame,
    late_readings: DataFrame,
    delivery_id: str,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Upsert the bins that receive ``late_readings`` and those whose preceding bin changed.

    Returns the rows written. Idempotent: merging the same ``delivery_id`` again is a no-op.
    """
    if (committed_df := feature_table.written(delivery_id)) is not None:
        return committed_df
    late_aggregates = materialize(
        aggregate_lookback_bins(
            onsets, late_readings, "onset_time", lookback_hours, bin_minutes
        )
    )
    existing_df = feature_table.read(matching=late_aggregates.select("stay_id"))
    changed_df = merge_and_recompute(
        late_aggregates,
        existing_df.join(late_aggregates, ["stay_id", "vital"], "left_semi"),
        [*BIN_KEYS, "onset_time"],
        reading_measures(),
        lambda bin_aggregates: with_features(bin_aggregates, "onset_time", bin_minutes),
    )
    return feature_table.upsert(changed_df, delivery_id)
