"""Summary and audit reports for a derived cohort."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from onsetflow.functions.measures import min_measure, count_measure
from onsetflow.functions.times import HOUR, elapsed, month_label
from onsetflow.operators.quantiles import aggregate_with_median
from onsetflow.plans.cohort.onset import (
    OnsetRule,
    find_first_onsets,
    with_score_window_aggregates,
)
from onsetflow.plans.cohort.suspicion import (
    CultureWindow,
    aggregate_specimens,
    match_cultures,
    get_distinct_order_starts,
    get_suspicion_times,
)
from onsetflow.plans.features.readings import join_within_lookback, get_vital_readings
from onsetflow.sources.scratch import materialize


def audit_culture_matches(
    orders: DataFrame,
    culture_results: DataFrame,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Return prior and next culture counts and selected specimen IDs per antibiotic start."""
    return match_cultures(
        get_distinct_order_starts(orders), aggregate_specimens(culture_results), window
    ).select(
        "subject_id",
        "antibiotic_time",
        zeroifnull("prior_count").alias("n_prior"),
        zeroifnull("next_count").alias("n_next"),
        col("prior_culture.micro_specimen_id").alias("prior_specimen_id"),
        col("next_culture.micro_specimen_id").alias("next_specimen_id"),
    )


def summarize_score_windows(
    suspicions: DataFrame, sofa: DataFrame, rule: OnsetRule = OnsetRule()
) -> DataFrame:
    """Compute SOFA score counts, first qualifying time and peak in each suspicion's window."""
    score = col("sofa_24hours")
    meets_threshold = score >= rule.min_score
    measures = {
        "n_scores": count_measure(),
        "n_qualifying": count_measure().only(meets_threshold),
        "first_qualifying_time": min_measure("endtime").only(meets_threshold),
        "peak": min_measure(struct((-score).alias("negated_score"), "endtime")),
    }
    return with_score_window_aggregates(
        suspicions, sofa.filter(score.isNotNull()), measures, rule
    ).select(
        *suspicions.columns,
        zeroifnull("n_scores").alias("n_scores"),
        zeroifnull("n_qualifying").alias("n_qualifying"),
        "first_qualifying_time",
        (-col("peak.negated_score")).alias("peak_score"),
        col("peak.endtime").alias("peak_time"),
    )


def compute_rule_sensitivity(
    suspicions: DataFrame,
    sofa: DataFrame,
    min_scores: Sequence[int],
    time_limits: Sequence[tuple[int, int]],
    baseline: OnsetRule = OnsetRule(),
) -> DataFrame:
    """Compute cohort size and onset timing for each combination of threshold and time limits.

    Thresholds with the same time limits are evaluated in a single pass over the scores.
    """
    rules = [
        OnsetRule(score, *limits) for score, limits in product(min_scores, time_limits)
    ]
    onset_columns = {
        rule: f"onset_{index}" for index, rule in enumerate([*rules, baseline])
    }
    measures_by_limits: dict[OnsetRule, dict] = {}
    for rule, name in onset_columns.items():
        limits = OnsetRule(before_hours=rule.before_hours, after_hours=rule.after_hours)
        first_qualifying_time = min_measure("endtime").only(
            col("sofa_24hours") >= rule.min_score
        )
        measures_by_limits.setdefault(limits, {})[name] = first_qualifying_time
    scores = sofa.filter(
        col("sofa_24hours") >= min(rule.min_score for rule in onset_columns)
    )
    for limits, measures in measures_by_limits.items():
        suspicions = with_score_window_aggregates(suspicions, scores, measures, limits)

    def get_earliest_onset(name: str) -> Column:
        onset = struct("suspected_infection_time", col(name).alias("sofa_time"))
        return F.min(when(isnotnull(name), onset)).alias(name)

    def summarize_rule(rule: OnsetRule) -> Column:
        onset = col(onset_columns[rule])
        baseline_onset = col(onset_columns[baseline])
        delay = elapsed(onset["suspected_infection_time"], onset["sofa_time"], HOUR)
        return struct(
            *(lit(value).alias(name) for name, value in vars(rule).items()),
            count(onset).alias("n_stays"),
            count_if(onset["sofa_time"] == baseline_onset["sofa_time"]).alias(
                "n_same_onset"
            ),
            avg(delay).alias("mean_hours_after_suspicion"),
        )

    stays = suspicions.groupBy("stay_id").agg(
        *map(get_earliest_onset, onset_columns.values())
    )
    return stays.agg(array(*map(summarize_rule, rules)).alias("rules")).select(
        inline("rules")
    )


def reconcile_onsets(derived: DataFrame, supplied: DataFrame) -> DataFrame:
    """Compare the derived and supplied ``onset_time`` for each ``stay_id``."""
    joined = derived.withColumnRenamed("onset_time", "derived_time").join(
        supplied.withColumnRenamed("onset_time", "supplied_time"), "stay_id", "full"
    )
    status = (
        when(isnull("supplied_time"), "derived_only")
        .when(isnull("derived_time"), "supplied_only")
        .when(col("derived_time") == col("supplied_time"), "same")
        .otherwise("different")
    )
    hours_apart = elapsed("derived_time", "supplied_time", HOUR)
    return joined.withColumns({"status": status, "hours_apart": hours_apart})


def compute_attrition(
    stays: DataFrame,
    orders: DataFrame,
    culture_results: DataFrame,
    sofa: DataFrame,
    chart_events: DataFrame,
) -> DataFrame:
    """Count remaining stays and patients per step, from admission to usable pre-onset vitals."""
    suspicions = materialize(get_suspicion_times(orders, culture_results))
    onsets = materialize(
        find_first_onsets(suspicions, sofa).select("stay_id", "sofa_time")
    )
    # Each table derives from the previous one, so reaching a step implies passing all earlier ones.
    rows_by_step = {
        "antibiotic": orders,
        "suspected": suspicions,
        "onset": onsets,
        "vitals": join_within_lookback(
            get_vital_readings(chart_events), onsets, "sofa_time"
        ),
    }
    steps = dict(enumerate(["all_stays", *rows_by_step], start=1))
    stay_steps = stays.select("stay_id", "subject_id", lit(1).alias("step_no"))
    for step_no, rows in enumerate(rows_by_step.values(), start=2):
        qualifying_stays = rows.select("stay_id", lit(step_no).alias("step_no"))
        stay_steps = stay_steps.unionByName(qualifying_stays, allowMissingColumns=True)
    patients = (
        stay_steps.groupBy("stay_id")
        .agg(
            F.max("subject_id").alias("subject_id"), F.max("step_no").alias("furthest")
        )
        .filter(isnotnull("subject_id"))
        .groupBy("subject_id")
        .agg(
            *(
                count_if(col("furthest") >= step_no).alias(step)
                for step_no, step in steps.items()
            )
        )
    )
    rows = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            zeroifnull(F.sum(step)).alias("n_stays"),
            count_if(col(step) > 0).alias("n_patients"),
        )
        for step_no, step in steps.items()
    )
    return patients.agg(array(*rows).alias("steps")).select(inline("steps"))


def compute_incidence(stays: DataFrame, onsets: DataFrame) -> DataFrame:
    """Compute onset rate and median time to onset by care unit and month, by unit, and overall."""
    unit = coalesce("careunit", lit("unknown"))
    rollup_label = lit("all")
    levels = {
        "unit_month": (unit, month_label("intime")),
        "unit": (unit, rollup_label),
        "total": (rollup_label, rollup_label),
    }
    grouping_keys = (
        struct(
            lit(level).alias("level"),
            care_unit.alias("careunit"),
            month.alias("admit_month"),
        )
        for level, (care_unit, month) in levels.items()
    )
    rows = stays.join(onsets, "stay_id", "left").select(
        inline(array(*grouping_keys)),
        elapsed("intime", "onset_time", HOUR).alias("hours"),
    )
    return aggregate_with_median(
        rows,
        ["level", "careunit", "admit_month"],
        "hours",
        "median_hours_to_onset",
        count("*").alias("n_stays"),
        count("hours").alias("n_onsets"),
        (count("hours") / count("*")).alias("onset_rate"),
    )
