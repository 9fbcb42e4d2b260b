"""Training samples anchored at onset times (positive) or non-onset times (negative)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from onsetflow.codes import POOLED_VITAL_ITEMS, VitalItems
from onsetflow.functions.numeric import flag
from onsetflow.functions.times import (
    HOUR,
    SECOND,
    elapsed_whole,
    floor_time,
    midpoint,
    shift,
)
from onsetflow.operators.quantiles import aggregate_with_median
from onsetflow.plans.features.bins import (
    BIN_MINUTES,
    FEATURES,
    aggregate_lookback_bins,
    with_features,
)
from onsetflow.plans.features.grid import Grid, compute_step_means
from onsetflow.plans.features.readings import LOOKBACK_HOURS, join_within_lookback

EARLY_GAP_HOURS = 24


def _stay_midpoint() -> Column:
    return floor_time(midpoint("first_time", "last_time"), SECOND)


def _early_anchor_time(gap_hours: int) -> Column:
    """Return onset time minus ``gap_hours``, or null if there is no onset or no reading by then."""
    anchor = shift("onset_time", -gap_hours * HOUR)
    return when(col("first_time") <= anchor, anchor)


def build_negative_anchors(spans: DataFrame, onsets: DataFrame) -> DataFrame:
    """Anchor each observed stay without an onset at the midpoint of its observation period."""
    return spans.join(onsets, "stay_id", "left_anti").withColumns(
        {"anchor": _stay_midpoint(), "label": lit(0)}
    )


def build_early_anchors(
    spans: DataFrame, onsets: DataFrame, gap_hours: int = EARLY_GAP_HOURS
) -> DataFrame:
    """Build negative samples from septic stays so a model cannot rely on patient identity."""
    anchored = onsets.join(spans.drop("last_time"), "stay_id").withColumns(
        {"anchor": _early_anchor_time(gap_hours), "label": lit(0)}
    )
    return anchored.filter(isnotnull("anchor"))


def build_training_anchors(
    spans: DataFrame, onsets: DataFrame, gap_hours: int = EARLY_GAP_HOURS
) -> DataFrame:
    """Build onset, negative and early anchors (``stay_id``, ``anchor``, ``kind``, ``label``)."""
    anchor_specs = {
        "onset": (col("onset_time"), 1),
        "negative": (when(isnull("onset_time"), _stay_midpoint()), 0),
        "early": (_early_anchor_time(gap_hours), 0),
    }
    candidates = (
        struct(
            anchor.alias("anchor"), lit(kind).alias("kind"), lit(label).alias("label")
        )
        for kind, (anchor, label) in anchor_specs.items()
    )
    stays = onsets.join(spans, "stay_id", "full")
    return stays.select("stay_id", inline(array(*candidates))).filter(
        isnotnull("anchor")
    )


def build_labelled_features(
    anchors: DataFrame,
    readings: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Compute binned vital features over the lookback of each :func:`build_training_anchors` row."""
    summaries = aggregate_lookback_bins(
        anchors, readings, "anchor", lookback_hours, bin_minutes
    )
    return with_features(summaries, "anchor", bin_minutes).select(
        "stay_id",
        "anchor",
        "kind",
        "vital",
        "bin_start",
        "bin_end",
        "minutes_from_anchor",
        *FEATURES,
        "label",
    )


def compute_trajectories(
    anchors: DataFrame, readings: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Compute each vital's mean and median by anchor kind and whole hours before the anchor.

    Every anchor contributes one average per hour, so that densely monitored stays do not dominate.
    """
    hours_before = elapsed_whole("charttime", "anchor", HOUR).cast("int")
    grouping_keys = ["kind", "vital", "hours_before"]
    hourly_means = (
        join_within_lookback(readings, anchors, "anchor", lookback_hours)
        .withColumn("hours_before", hours_before)
        .filter(col("hours_before") < lookback_hours)
        .groupBy("stay_id", "anchor", *grouping_keys)
        .agg(avg("valuenum").alias("average"))
        .select(*grouping_keys, "average")
    )
    extra_aggs = count("*").alias("n_stays"), avg("average").alias("mean_val")
    return aggregate_with_median(
        hourly_means, grouping_keys, "average", "median_val", *extra_aggs
    )


def build_masked_sequences(
    anchors: DataFrame,
    chart_events: DataFrame,
    grid: Grid = Grid(),
    items: VitalItems = POOLED_VITAL_ITEMS,
) -> DataFrame:
    """Build a steps-by-vitals ``means`` array and a ``mask`` (1 where observed) for each anchor.

    Missing means are zero-filled. ``seq_length`` counts steps from the first observed one onward.
    """
    means = array(*(f"{vital}_mean" for vital in items))
    observed_steps = (
        compute_step_means(
            anchors.select("stay_id", "anchor"), chart_events, "anchor", grid, items
        )
        .groupBy("stay_id", "anchor")
        .agg(
            map_from_entries(collect_list(struct("step", means))).alias("by_step"),
            F.min("step").alias("first_step"),
        )
    )
    null_vector = array_repeat(lit(None).cast("double"), len(items))
    dense = transform(
        grid.steps(), lambda step: coalesce(col("by_step")[step], null_vector)
    )

    def transform_elements(func: Callable[[Column], Column]) -> Column:
        return transform("dense", lambda step: transform(step, func))

    return (
        anchors.join(observed_steps, ["stay_id", "anchor"], "left")
        .withColumn("dense", dense)
        .select(
            "stay_id",
            "anchor",
            "label",
            transform_elements(zeroifnull).alias("means"),
            transform_elements(lambda mean: flag(mean.isNotNull())).alias("mask"),
            zeroifnull(grid.n_steps - col("first_step"))
            .cast("int")
            .alias("seq_length"),
        )
    )
