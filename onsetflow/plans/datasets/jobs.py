"""Entry points that build labels and training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onsetflow.codes import VITAL_ITEMS
from onsetflow.plans.cohort.actions import get_first_actions, with_care_stage
from onsetflow.plans.cohort.tables import read_actions, read_onsets
from onsetflow.plans.datasets import anchors, labels, point_features
from onsetflow.plans.datasets.anchors import EARLY_GAP_HOURS
from onsetflow.plans.datasets.labels import HORIZONS
from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.grid import Grid
from onsetflow.plans.features.readings import (
    LOOKBACK_HOURS,
    get_observed_spans,
    get_vital_readings,
)
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import Inputs, read_input, read_inputs
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Store


def _load_vital_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return get_vital_readings(read_input(spark, inputs, "chartevents"))


def _load_spans_and_onsets(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return get_observed_spans(_load_vital_readings(spark, inputs)), read_onsets(
        spark, inputs
    )


def negative_cohort(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build one negative anchor for each observed stay without an onset."""
    return anchors.build_negative_anchors(*_load_spans_and_onsets(spark, inputs))


def early_windows(
    spark: SparkSession, inputs: Inputs, *, gap_hours: int = EARLY_GAP_HOURS
) -> DataFrame:
    """Build a negative anchor ``gap_hours`` before onset for each septic stay observed by then."""
    return anchors.build_early_anchors(
        *_load_spans_and_onsets(spark, inputs), gap_hours
    )


def training_set(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    gap_hours: int = EARLY_GAP_HOURS,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Write labelled vital features for the onset, negative and early anchors."""
    samples = anchors.build_training_anchors(
        *_load_spans_and_onsets(spark, inputs), gap_hours
    )
    features = anchors.build_labelled_features(
        samples, _load_vital_readings(spark, inputs), lookback_hours, bin_minutes
    )
    return Store(spark, output).table("training_set").replace(features)


def masked_sequences(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    grid: Grid = Grid(),
) -> DataFrame:
    """Write one fixed-length, masked sequence of vital means per training anchor."""
    samples = materialize(
        anchors.build_training_anchors(*_load_spans_and_onsets(spark, inputs))
    )
    sequences = anchors.build_masked_sequences(
        samples, read_input(spark, inputs, "chartevents"), grid
    )
    return Store(spark, output).table("masked_sequences").replace(sequences)


def pre_onset_trajectories(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare hourly vital trajectories before onset, negative and early anchors."""
    samples = anchors.build_training_anchors(*_load_spans_and_onsets(spark, inputs))
    return anchors.compute_trajectories(samples, _load_vital_readings(spark, inputs))


def horizon_labels(
    spark: SparkSession, inputs: Inputs, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Label prediction points by whether an onset occurs within each horizon."""
    points = read_input(spark, inputs, "prediction_points").drop("subject_id")
    labelled = labels.with_onset_labels(points, read_onsets(spark, inputs), horizons)
    return labelled.withColumnsRenamed({f"onset_{h}h": f"label_{h}h" for h in horizons})


def action_labels(
    spark: SparkSession, inputs: Inputs, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Mark the prediction points that a blood culture or a systemic antibiotic follows soon."""
    points = read_input(spark, inputs, "prediction_points")
    labelled = labels.with_action_labels(points, read_actions(spark, inputs), horizons)
    return labelled.drop("subject_id", "stay_id", "t")


def care_stage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each prediction point stage 2 if both culture and antibiotic have occurred, else 1."""
    points = read_input(spark, inputs, "prediction_points")
    points_with_stage = with_care_stage(
        points, get_first_actions(read_actions(spark, inputs)), "t"
    )
    return points_with_stage.drop("subject_id", "stay_id", "t")


def trailing_vital_features(
    spark: SparkSession, inputs: Inputs, *, spans: Sequence[int] = (1, 4, 12)
) -> DataFrame:
    """Aggregate each vital over trailing windows of ``spans`` hours at each prediction point."""
    points, chart_events = read_inputs(
        spark, inputs, "prediction_points", "chartevents"
    )
    return point_features.compute_trailing_summaries(points, chart_events, spans)


def known_vitals_at_points(
    spark: SparkSession, inputs: Inputs, *, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return the latest vitals available to a live system as of each prediction point."""
    points, chart_events = read_inputs(
        spark, inputs, "prediction_points", "chartevents"
    )
    known_vitals = point_features.with_latest_vitals(
        points, chart_events, hours=lookback_hours, as_known=True
    )
    return known_vitals.select(
        "point_id", *VITAL_ITEMS, col("n_vitals").alias("n_known")
    )


def vital_trend_flags(
    spark: SparkSession, inputs: Inputs, *, hours: int = 4
) -> DataFrame:
    """Flag prediction points with falling mean arterial pressure or rising respiratory rate."""
    points, chart_events = read_inputs(
        spark, inputs, "prediction_points", "chartevents"
    )
    return point_features.compute_trend_flags(points, chart_events, hours)


def multitask_examples(
    spark: SparkSession, inputs: Inputs, output: Location | None = None
) -> DataFrame:
    """Write features, stage and three four-hour targets per at-risk point, partitioned by split."""
    tables = ("prediction_points", "chartevents", "notes")
    points, chart_events, notes = read_inputs(spark, inputs, *tables)
    actions = read_actions(spark, inputs)
    labelled = labels.with_action_labels(points, actions, [4])
    labelled = labels.points_at_risk(labelled, read_onsets(spark, inputs), [4])
    labelled = materialize(
        labels.with_split(with_care_stage(labelled, get_first_actions(actions), "t"))
    )
    examples = point_features.with_multimodal_means(
        labelled, chart_events, notes
    ).select(
        "point_id",
        "subject_id",
        "split",
        "stage",
        "vital_means",
        "note_embedding",
        "onset_4h",
        "culture_4h",
        "antibiotic_4h",
    )
    return Store(spark, output).table("multitask_examples").replace(examples, ["split"])
