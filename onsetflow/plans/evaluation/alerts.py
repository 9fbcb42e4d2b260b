"""Alert evaluation for the full model: lead times, threshold trade-offs and cases for review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from onsetflow.functions.times import HOUR, MICROSECOND, elapsed, shift
from onsetflow.operators.ordered import with_next_event_times
from onsetflow.operators.quantiles import aggregate_with_median
from onsetflow.plans.evaluation.metrics import filter_full_model
from onsetflow.sources.scratch import materialize

ALERT_TARGET = "onset_4h"
ALERT_THRESHOLD = 0.5


def filter_alert_scores(scores: DataFrame, target: str = ALERT_TARGET) -> DataFrame:
    """Return the full model's scores for ``target``, which are used to raise alerts."""
    return filter_full_model(scores).filter(col("target") == target)


def get_first_interventions(stays: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each stay's first action time between admission and discharge, or null if none."""
    stays_with_next_action = with_next_event_times(
        stays.select("stay_id", "subject_id", "intime", "outtime"),
        actions,
        ["subject_id"],
        after=shift("intime", -MICROSECOND),
        time="action_time",
        kinds={"next_time": lit(True)},
    )
    in_stay = isnull("outtime") | (col("next_time") <= col("outtime"))
    return stays_with_next_action.select(
        "stay_id", when(in_stay, col("next_time")).alias("first_action_time")
    )


def compute_lead_times(
    scores: DataFrame, interventions: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute hours from first alert to first action per ``threshold`` and stay that reaches it."""
    first_alerts = (
        struct(
            lit(threshold).alias("threshold"),
            F.min(when(col("score") >= threshold, col("t"))).alias("first_alert_time"),
        )
        for threshold in thresholds
    )
    return (
        scores.filter(col("score") >= min(thresholds))
        .groupBy("stay_id")
        .agg(array(*first_alerts).alias("alerts"))
        .join(interventions, "stay_id")
        .select("stay_id", inline("alerts"), "first_action_time")
        .filter(isnotnull("first_alert_time"))
        .withColumn(
            "lead_hours", elapsed("first_alert_time", "first_action_time", HOUR)
        )
    )


def compute_threshold_trade_off(
    scores: DataFrame, interventions: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Count early, late and no-action alerts per threshold, with early alerts' median lead time."""
    lead_times = compute_lead_times(
        scores, interventions, [pct / 100 for pct in threshold_pcts]
    )
    lead_hours = col("lead_hours")
    has_alert = isnotnull("stay_id")
    # Placeholder rows with a null stay_id keep thresholds that no stay reaches in the report.
    placeholders = scores.sparkSession.tvf.explode(lit(list(threshold_pcts))).toDF(
        "threshold_pct"
    )
    rows = lead_times.select(
        rint(col("threshold") * 100).cast("int").alias("threshold_pct"),
        "stay_id",
        lead_hours,
        when(lead_hours > 0, lead_hours).alias("early_lead"),
    ).unionByName(placeholders, allowMissingColumns=True)
    return aggregate_with_median(
        rows,
        ["threshold_pct"],
        "early_lead",
        "median_lead_hours",
        count_if(has_alert).alias("n_alerted"),
        count_if(lead_hours > 0).alias("n_early"),
        count_if(lead_hours <= 0).alias("n_late"),
        count_if(has_alert & lead_hours.isNull()).alias("n_no_action"),
    )


def select_explanation_cases(
    labelled_scores: DataFrame,
    notes: DataFrame,
    cases_per_kind: int,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Select the most confident hits, false alarms and misses.

    Returns at most one case per stay and kind, with the ID of the latest note as of that case.
    """
    has_alert = col("score") >= threshold
    is_positive = col("label") == 1
    case_kind = (
        when(has_alert & is_positive, "hit")
        .when(has_alert, "false_alarm")
        .otherwise("miss")
    )
    sort_key = when(has_alert, -col("score")).otherwise(col("score")).alias("doubt")
    # Filtering on this rank lets Spark keep only each partition's top rows before the shuffle.
    rank = row_number().over(
        Window.partitionBy("case_kind").orderBy("doubt", "t", "stay_id")
    )
    cases = materialize(
        labelled_scores.filter(has_alert | is_positive)
        .groupBy(case_kind.alias("case_kind"), "stay_id")
        .agg(F.min(struct(sort_key, "t", "score")).alias("clearest"))
        .select("case_kind", "stay_id", "clearest.*")
        .select("case_kind", rank.alias("rank_no"), "stay_id", "t", "score")
        .filter(col("rank_no") <= cases_per_kind)
    )
    note_age = col("t") - col("charttime")
    # There are at most 3 * cases_per_kind cases, so they are safe to broadcast.
    latest_notes = (
        notes.join(broadcast(cases), "stay_id")
        .filter(col("charttime") <= col("t"))
        .groupBy("case_kind", "rank_no")
        .agg(F.min(struct(note_age, "note_id"))["note_id"].alias("note_id"))
    )
    return cases.join(latest_notes, ["case_kind", "rank_no"], "left")
