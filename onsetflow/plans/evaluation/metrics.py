"""Ranking and calibration metrics for logged risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from onsetflow.functions.times import month_label
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ranking import (
    exact_metrics,
    precision,
    ranked_tallies,
    sketched_auroc,
)
from onsetflow.plans.cohort.actions import stage_as_of

MODEL_KEYS = ("target", "variant")
FULL_VARIANT = "full"


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the rows where both score and label are non-null."""
    return scores.filter(isnotnull("score") & isnotnull("label"))


def filter_full_model(scores: DataFrame) -> DataFrame:
    """Return the scores of the model variant that uses all modalities."""
    return scores.filter(col("variant") == FULL_VARIANT)


def compute_roc_pr_curves(scores: DataFrame) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    class_counts = scores.groupBy(*MODEL_KEYS).agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
    )
    return lookup_join(
        ranked_tallies(scores, MODEL_KEYS), class_counts, MODEL_KEYS
    ).select(
        *MODEL_KEYS,
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        precision().alias("precision"),
        try_divide("true_positives", "n_positive").alias("recall"),
        try_divide("false_positives", "n_negative").alias("false_positive_rate"),
    )


def compute_calibration_buckets(scores: DataFrame, n_buckets: int) -> DataFrame:
    """Compute the mean score and event rate per equal-width bucket.

    A score of 1 is assigned to the last bucket.
    """
    bucket = least(floor(col("score") * n_buckets) + 1, lit(n_buckets)).cast("int")
    return scores.groupBy(*MODEL_KEYS, bucket.alias("bucket")).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        avg("score").alias("mean_score"),
        avg("label").alias("event_rate"),
    )


def estimate_monthly_auroc(scores: DataFrame) -> DataFrame:
    """Estimate each model's AUROC per month and overall (``period`` = 'all')."""
    periods = explode(array(month_label("t"), lit("all")))
    return sketched_auroc(scores.withColumn("period", periods), [*MODEL_KEYS, "period"])


def compute_ablation_metrics(scores: DataFrame) -> DataFrame:
    """Compare each variant's metrics with the full model's on the predictions that both made.

    Predictions are deduplicated by taking the maximum score and label. Both models are evaluated
    against the full model's label.
    """
    join_keys = ["stay_id", "t", "target"]
    deduplicated = scores.groupBy(*join_keys, "variant").agg(
        F.max("score").alias("score"), F.max("label").alias("label")
    )
    full_scores = filter_full_model(deduplicated).select(
        *join_keys, col("score").alias("full_score"), "label"
    )
    pairs = (
        deduplicated.filter(col("variant") != FULL_VARIANT)
        .drop("label")
        .join(full_scores, join_keys)
    )
    exploded_scores = posexplode(array("score", "full_score")).alias("is_full", "score")
    metrics = exact_metrics(
        pairs.select(*MODEL_KEYS, "label", exploded_scores), [*MODEL_KEYS, "is_full"]
    )
    metric_names = ("auroc", "auprc")

    def get_metric(is_full: int, name: str) -> Column:
        return F.max(when(col("is_full") == is_full, col(name)))

    return metrics.groupBy(*MODEL_KEYS).agg(
        F.max("n_rows").alias("n_pairs"),
        *(get_metric(0, name).alias(name) for name in metric_names),
        *(get_metric(1, name).alias(f"full_{name}") for name in metric_names),
        *(
            (get_metric(0, name) - get_metric(1, name)).alias(f"{name}_delta")
            for name in metric_names
        ),
    )


def compute_stage_metrics(
    scores: DataFrame, stays: DataFrame, first_actions: DataFrame
) -> DataFrame:
    """Compute ranking metrics and the Brier score per target and care stage.

    Scores with no matching row in ``stays`` are dropped.
    """
    actions_by_stay = lookup_join(
        stays.select("stay_id", "subject_id"), first_actions, ["subject_id"]
    )
    scores_with_stage = stage_as_of(
        lookup_join(scores, actions_by_stay, ["stay_id"], "inner"), "t"
    )
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    squared_error = positives * (1 - score) * (1 - score) + negatives * score * score
    brier = (F.sum(squared_error) / F.sum(positives + negatives)).alias("brier")
    return exact_metrics(scores_with_stage, ["target", "stage"], brier)
