"""Incremental refresh of the suspicion and cohort tables for late-arriving culture results.

Only the patients and stays that a delivery can affect are recomputed. Every write is tagged with
the delivery ID to make it idempotent, so completed steps are not repeated after a restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from onsetflow.operators.changes import UNCHANGED, get_changed_rows, diff_snapshots
from onsetflow.plans.cohort.onset import OnsetRule, build_sepsis_cohort
from onsetflow.plans.cohort.suspicion import (
    ORDER_COLUMNS,
    CultureWindow,
    flag_suspected_infections,
)
from onsetflow.sources.scratch import materialize
from onsetflow.sources.store import Table


def refresh_suspicion(
    suspicion_table: Table,
    existing_results: DataFrame,
    late_results: DataFrame,
    delivery_id: str,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Upsert and return the suspicion rows changed by late-arriving culture results."""
    if (committed_rows := suspicion_table.written(delivery_id)) is not None:
        return committed_rows
    all_results = existing_results.unionByName(late_results)

    def get_results_for_specimens(df: DataFrame) -> DataFrame:
        return all_results.join(
            df.select("micro_specimen_id"), "micro_specimen_id", "left_semi"
        )

    # A late row can reassign a specimen to another patient, so every patient on it is affected.
    affected_patients = materialize(
        get_results_for_specimens(late_results).select("subject_id").distinct()
    )
    affected_results = get_results_for_specimens(
        all_results.join(affected_patients, "subject_id", "left_semi")
    )
    old_orders = suspicion_table.read(matching=affected_patients)
    new_orders = flag_suspected_infections(
        old_orders.select(*ORDER_COLUMNS), affected_results, window
    )
    return suspicion_table.upsert(
        get_changed_rows(old_orders, new_orders, suspicion_table.keys), delivery_id
    )


def refresh_cohort(
    cohort_table: Table,
    change_log: Table,
    flagged_orders: DataFrame,
    changed_orders: DataFrame,
    sofa: DataFrame,
    delivery_id: str,
    rule: OnsetRule = OnsetRule(),
) -> None:
    """Insert, update and delete the onsets of stays with changed orders, and log each change.

    Deletes are needed because an earlier culture can shift a suspicion out of range of all
    qualifying scores.
    """
    affected_stays = changed_orders.select("stay_id")
    old_cohort = cohort_table.read(matching=affected_stays)
    new_cohort = build_sepsis_cohort(
        flagged_orders.join(affected_stays, "stay_id", "left_semi"), sofa, rule
    )
    changes = diff_snapshots(old_cohort, new_cohort, cohort_table.keys).filter(
        col("action") != UNCHANGED
    )
    logged_changes = change_log.append(
        changes.withColumn("delivery_id", lit(delivery_id)), delivery_id
    )
    updates = logged_changes.select("stay_id", "new.*").select(*new_cohort.columns)
    cohort_table.upsert(updates, delivery_id, delete=isnull("sofa_time"))
