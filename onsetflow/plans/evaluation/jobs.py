"""Entry points that evaluate and recalibrate a log of risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from onsetflow.models.calibration import fit_isotonic_blocks, fit_platt_scaling
from onsetflow.operators.bootstrap import auroc_interval
from onsetflow.operators.ranking import exact_metrics
from onsetflow.plans.cohort.actions import get_first_actions
from onsetflow.plans.cohort.tables import read_actions
from onsetflow.plans.evaluation import alerts, metrics
from onsetflow.plans.evaluation.alerts import ALERT_TARGET, ALERT_THRESHOLD
from onsetflow.plans.evaluation.metrics import (
    MODEL_KEYS,
    filter_full_model,
    filter_labelled_scores,
)
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import Inputs, read_input
from onsetflow.sources.store import Store


def _load_labelled_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return filter_labelled_scores(read_input(spark, inputs, "risk_scores"))


def _load_scores_and_interventions(
    spark: SparkSession, inputs: Inputs, target: str
) -> tuple[DataFrame, DataFrame]:
    scores = alerts.filter_alert_scores(
        read_input(spark, inputs, "risk_scores"), target
    )
    stays = read_input(spark, inputs, "icustays")
    return scores, alerts.get_first_interventions(stays, read_actions(spark, inputs))


def ranking_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact AUROC and AUPRC for each logged model."""
    return exact_metrics(_load_labelled_scores(spark, inputs), MODEL_KEYS)


def approx_ranking_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate monthly AUROC from sketches, in one pass and without sorting the score log."""
    return metrics.estimate_monthly_auroc(_load_labelled_scores(spark, inputs))


def threshold_curves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute precision, recall and false positive rate at every possible alert threshold."""
    return metrics.compute_roc_pr_curves(_load_labelled_scores(spark, inputs))


def auroc_bootstrap_interval(
    spark: SparkSession,
    inputs: Inputs,
    *,
    resamples: int = 500,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for the full model's AUROC, clustered by stay."""
    labelled_scores = filter_full_model(_load_labelled_scores(spark, inputs))
    intervals = auroc_interval(
        labelled_scores, ["target"], "stay_id", resamples, confidence
    )
    return intervals.withColumnRenamed("n_clusters", "n_stays")


def modality_ablation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each ablated variant's AUROC and AUPRC with the full model's."""
    return metrics.compute_ablation_metrics(_load_labelled_scores(spark, inputs))


def metrics_by_care_stage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate the full model by care stage: early triage and after both clinical actions."""
    scores = filter_full_model(_load_labelled_scores(spark, inputs))
    stays = read_input(spark, inputs, "icustays")
    return metrics.compute_stage_metrics(
        scores, stays, get_first_actions(read_actions(spark, inputs))
    )


def calibration_curve(
    spark: SparkSession, inputs: Inputs, *, buckets: int = 10
) -> DataFrame:
    """Compare mean predicted risk with the observed event rate in each score bucket."""
    return metrics.compute_calibration_buckets(
        _load_labelled_scores(spark, inputs), buckets
    )


def score_recalibration(
    spark: SparkSession, inputs: Inputs, output: Location | None = None
) -> DataFrame:
    """Fit and store Platt scaling parameters that calibrate each model's scores."""
    platt_params = fit_platt_scaling(_load_labelled_scores(spark, inputs), MODEL_KEYS)
    return Store(spark, output).table("score_corrections").replace(platt_params)


def isotonic_calibration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit an isotonic regression from score to event rate for each model."""
    return fit_isotonic_blocks(_load_labelled_scores(spark, inputs), MODEL_KEYS)


def lead_time(
    spark: SparkSession,
    inputs: Inputs,
    *,
    target: str = ALERT_TARGET,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Time each stay's first alert against its first blood culture or systemic antibiotic."""
    scores, interventions = _load_scores_and_interventions(spark, inputs, target)
    return alerts.compute_lead_times(scores, interventions, [threshold]).drop(
        "threshold"
    )


def lead_time_by_threshold(
    spark: SparkSession,
    inputs: Inputs,
    *,
    target: str = ALERT_TARGET,
    percents: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Summarize the trade-off between lead time and unnecessary alerts across thresholds."""
    return alerts.compute_threshold_trade_off(
        *_load_scores_and_interventions(spark, inputs, target), percents
    )


def explanation_cases(
    spark: SparkSession,
    inputs: Inputs,
    *,
    target: str = ALERT_TARGET,
    threshold: float = ALERT_THRESHOLD,
    per_kind: int = 10,
) -> DataFrame:
    """Select the model's most confident hits, misses and false alarms for clinician review."""
    scores = alerts.filter_alert_scores(_load_labelled_scores(spark, inputs), target)
    return alerts.select_explanation_cases(
        scores, read_input(spark, inputs, "notes"), per_kind, threshold
    )
