"""Job entry points that build, refresh and report on the onset cohort."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from onsetflow.operators.changes import diff_snapshots
from onsetflow.plans.cohort import courses, reports
from onsetflow.plans.cohort.actions import filter_blood_cultures, filter_systemic_orders
from onsetflow.plans.cohort.onset import (
    MIN_DYSFUNCTION_SCORE,
    OnsetRule,
    filter_dysfunction_scores,
    find_first_onsets,
    build_sepsis_cohort,
)
from onsetflow.plans.cohort.refresh import refresh_cohort, refresh_suspicion
from onsetflow.plans.cohort.suspicion import (
    CultureWindow,
    aggregate_specimens,
    suspicion_of_infection,
    get_suspicion_times,
)
from onsetflow.plans.cohort.tables import (
    get_cohort_export_folder,
    get_cohort_table,
    read_onsets,
    get_suspicion_table,
)
from onsetflow.sources.csv_files import create_csv_writer
from onsetflow.sources.files import Location
from onsetflow.sources.inputs import (
    Inputs,
    read_input_from_path,
    read_input,
    read_inputs,
)
from onsetflow.sources.late_rows import Delivery
from onsetflow.sources.store import Store, Table


def _load_suspicion_times(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return get_suspicion_times(
        *read_inputs(spark, inputs, "antibiotic", "microbiologyevents")
    )


def _derive_onsets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    onsets = find_first_onsets(
        _load_suspicion_times(spark, inputs), read_input(spark, inputs, "sofa")
    )
    return onsets.select("stay_id", col("sofa_time").alias("onset_time"))


def suspected_infection(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Write each antibiotic order with a suspected infection flag based on matching cultures."""
    orders, culture_results = read_inputs(
        spark, inputs, "antibiotic", "microbiologyevents"
    )
    table = get_suspicion_table(Store(spark, output))
    return table.replace(suspicion_of_infection(orders, culture_results, window))


def organ_dysfunction(
    spark: SparkSession, inputs: Inputs, *, min_score: int = MIN_DYSFUNCTION_SCORE
) -> DataFrame:
    """Return the SOFA intervals with organ dysfunction, including their six organ subscores."""
    return filter_dysfunction_scores(read_input(spark, inputs, "sofa"), min_score)


def onset_cohort(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    window: CultureWindow = CultureWindow(),
    rule: OnsetRule = OnsetRule(),
    suspicion: Location | DataFrame | None = None,
) -> DataFrame:
    """Find each stay's Sepsis-3 onset, write the cohort table and export it as CSV.

    The suspicion table is built and written first, unless ``suspicion`` provides an existing one.
    """
    store = Store(spark, output)
    if suspicion is None:
        flagged_orders = suspected_infection(spark, inputs, store.root, window=window)
    else:
        flagged_orders = read_input_from_path(
            spark, suspicion, "suspicion_of_infection"
        )
    sofa = read_input(spark, inputs, "sofa")
    cohort = get_cohort_table(store).replace(
        build_sepsis_cohort(flagged_orders, sofa, rule)
    )
    get_cohort_export_folder(store).write(create_csv_writer(cohort))
    return cohort


def blood_systemic_onset_cohort(
    spark: SparkSession,
    inputs: Inputs,
    *,
    window: CultureWindow = CultureWindow(),
    rule: OnsetRule = OnsetRule(),
) -> DataFrame:
    """Derive the cohort from blood cultures and systemic antibiotics alone."""
    orders, culture_results, sofa = read_inputs(
        spark, inputs, "antibiotic", "microbiologyevents", "sofa"
    )
    flagged_orders = suspicion_of_infection(
        filter_systemic_orders(orders), filter_blood_cultures(culture_results), window
    )
    return build_sepsis_cohort(flagged_orders, sofa, rule)


def specimen_collapse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate culture results to one row per specimen, with a positive culture flag."""
    return aggregate_specimens(read_input(spark, inputs, "microbiologyevents"))


def culture_match_candidates(
    spark: SparkSession, inputs: Inputs, *, window: CultureWindow = CultureWindow()
) -> DataFrame:
    """Audit culture matching: report candidate counts and selected matches per antibiotic start."""
    orders, culture_results = read_inputs(
        spark, inputs, "antibiotic", "microbiologyevents"
    )
    return reports.audit_culture_matches(orders, culture_results, window)


def suspicion_score_windows(
    spark: SparkSession, inputs: Inputs, *, rule: OnsetRule = OnsetRule()
) -> DataFrame:
    """Summarize the SOFA scores in the window around each of a stay's suspected infections."""
    sofa = read_input(spark, inputs, "sofa")
    return reports.summarize_score_windows(
        _load_suspicion_times(spark, inputs), sofa, rule
    )


def onset_rule_sensitivity(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_scores: Sequence[int] = (2, 3, 4),
    time_limits: Sequence[tuple[int, int]] = ((48, 24), (24, 12), (6, 6)),
) -> DataFrame:
    """Report how stricter score thresholds and time windows affect cohort size and onset times."""
    sofa = read_input(spark, inputs, "sofa")
    return reports.compute_rule_sensitivity(
        _load_suspicion_times(spark, inputs), sofa, min_scores, time_limits
    )


def cohort_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the derived onsets against the supplied onset list."""
    return reports.reconcile_onsets(
        _derive_onsets(spark, inputs), read_onsets(spark, inputs)
    )


def cohort_attrition(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the stays and patients left after each inclusion step, for a study flow diagram."""
    table_names = (
        "icustays",
        "antibiotic",
        "microbiologyevents",
        "sofa",
        "chartevents",
    )
    return reports.compute_attrition(*read_inputs(spark, inputs, *table_names))


def onset_incidence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the onset rate and time to onset by care unit and admission month."""
    return reports.compute_incidence(
        read_input(spark, inputs, "icustays"), _derive_onsets(spark, inputs)
    )


def post_onset_organ_course(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the SOFA trajectory for the three days after each supplied onset."""
    return courses.compute_sofa_trajectory(
        read_onsets(spark, inputs), read_input(spark, inputs, "sofa")
    )


def organ_dysfunction_episodes(
    spark: SparkSession, inputs: Inputs, *, min_score: int = MIN_DYSFUNCTION_SCORE
) -> DataFrame:
    """Merge consecutive intervals of organ dysfunction into episodes."""
    return courses.build_dysfunction_episodes(
        read_input(spark, inputs, "sofa"), min_score
    )


def antibiotic_initiations(
    spark: SparkSession, inputs: Inputs, *, max_pause_hours: int = 24
) -> DataFrame:
    """Find systemic antibiotic initiations by deduplicating orders and merging renewals."""
    return courses.build_antibiotic_courses(
        read_input(spark, inputs, "antibiotic"), max_pause_hours
    )


def _build_late_result_deliveries(
    culture_results: DataFrame,
    delivery: Location | None,
    target: Table,
    hours: int,
    *other_inputs: DataFrame,
) -> list[Delivery]:
    if delivery is None:
        return [Delivery.replay(culture_results, "chartdate", hours, *other_inputs)]
    return Delivery.from_files(culture_results, "microbiologyevents", delivery, target)


def suspicion_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    delivery: Location | None = None,
    late_hours: int = 48,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Merge late-arriving culture results into the suspicion table and flag the changed rows.

    ``delivery`` is the path to the new results; the inputs must already include earlier deliveries.
    If omitted, historical results stored more than ``late_hours`` late are replayed as the delivery.
    All other settings must stay the same across refreshes of an output.
    """
    orders, culture_results = read_inputs(
        spark, inputs, "antibiotic", "microbiologyevents"
    )
    table = get_suspicion_table(Store(spark, output))
    batches = _build_late_result_deliveries(
        culture_results, delivery, table, late_hours, orders
    )
    batches[0].state_before(
        table, lambda: suspicion_of_infection(orders, batches[0].known, window)
    )
    changed_orders = reduce(
        DataFrame.unionByName,
        (
            refresh_suspicion(table, batch.known, batch.rows, batch.tag, window)
            for batch in batches
        ),
    )
    change_flags = changed_orders.select(
        *table.keys, lit(True).alias("changed")
    ).distinct()
    refreshed_orders = (
        table.read().join(change_flags, table.keys, "left").fillna({"changed": False})
    )
    return refreshed_orders.select(*changed_orders.columns, "changed")


def onset_cohort_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    delivery: Location | None = None,
    late_hours: int = 48,
    window: CultureWindow = CultureWindow(),
    rule: OnsetRule = OnsetRule(),
) -> DataFrame:
    """Merge late-arriving culture results into the cohort table and return a per-stay diff.

    ``delivery`` is the path to the new results; the inputs must already include earlier deliveries.
    If omitted, historical results stored more than ``late_hours`` late are replayed as the delivery.
    All other settings must stay the same across refreshes of an output.
    """
    orders, culture_results, sofa = read_inputs(
        spark, inputs, "antibiotic", "microbiologyevents", "sofa"
    )
    store = Store(spark, output)
    suspicion_table = get_suspicion_table(store)
    cohort_table = get_cohort_table(store)
    batches = _build_late_result_deliveries(
        culture_results, delivery, cohort_table, late_hours, orders, sofa
    )
    flagged_orders = batches[0].state_before(
        suspicion_table,
        lambda: suspicion_of_infection(orders, batches[0].known, window),
    )
    old_cohort = batches[0].state_before(
        cohort_table, lambda: build_sepsis_cohort(flagged_orders, sofa, rule)
    )

    change_log = store.table("onset_cohort_changes")
    for batch in batches:
        changed_orders = refresh_suspicion(
            suspicion_table, batch.known, batch.rows, batch.tag, window
        )
        refresh_cohort(
            cohort_table,
            change_log,
            suspicion_table.read(),
            changed_orders,
            sofa,
            batch.tag,
            rule,
        )

    time_cols = ("sofa_time", "suspected_infection_time")
    return diff_snapshots(
        old_cohort, cohort_table.read(), cohort_table.keys, time_cols
    ).select(
        "stay_id",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in time_cols
            for side in ("old", "new")
        ),
        "action",
    )
