"""Hand-computed boundary cases for the suspected-infection and sepsis onset rules."""

from datetime import timedelta

import pytest

from onsetflow.plans.cohort.onset import OnsetRule, build_sepsis_cohort
from onsetflow.plans.cohort.suspicion import (
    CultureWindow,
    aggregate_specimens,
    suspicion_of_infection,
)
from tests.support import JOBS, at, collect_sorted_rows, table

START = at("10 12:00")

# Each case lists the cultures around an antibiotic given at START, then the expected flag,
# suspicion time, culture time and specimen. A culture is a timestamp or a date, with an optional
# specimen description (default "BLOOD").
SUSPICION_CASES = {
    "no culture": ([], (0, None, None, None)),
    "exactly 72 hours before": (["07 12:00"], (1, "07 12:00", "07 12:00", "BLOOD")),
    "just too early": (["07 11:59:59.999999"], (0, None, None, None)),
    "at the start itself": (["10 12:00"], (0, None, None, None)),
    "exactly 24 hours after": (["11 12:00"], (1, "10 12:00", "11 12:00", "BLOOD")),
    "just too late": (["11 12:00:00.000001"], (0, None, None, None)),
    "dated three days before": (["07"], (1, "07", "07", "BLOOD")),
    "dated four days before": (["06"], (0, None, None, None)),
    "dated the same day": (["10"], (1, "10", "10", "BLOOD")),
    "dated the next day": (["11"], (1, "10 12:00", "11", "BLOOD")),
    "dated two days after": (["12"], (0, None, None, None)),
    "earliest beats nearest": (
        ["10 11:00", "08 09:00"],
        (1, "08 09:00", "08 09:00", "BLOOD"),
    ),
    "timed beats dated": (["09", "09 18:00"], (1, "09 18:00", "09 18:00", "BLOOD")),
    "no description": ([("09 08:00", None)], (0, None, "09 08:00", None)),
    "fields from both sides": (
        [("09 08:00", None), ("10 15:00", "URINE")],
        (1, "09 08:00", "09 08:00", "URINE"),
    ),
}


def make_culture_tables(spark, cultures_per_patient):
    antibiotic_records, culture_records = [], []
    for subject_id, cultures in enumerate(cultures_per_patient):
        antibiotic_records.append(
            {"subject_id": subject_id, "antibiotic": "x", "starttime": START}
        )
        for culture in cultures:
            time, description = (
                (culture, "BLOOD") if isinstance(culture, str) else culture
            )
            culture_records.append(
                {
                    "micro_specimen_id": len(culture_records),
                    "subject_id": subject_id,
                    "chartdate": at(time[:2]),
                    "charttime": at(time) if " " in time else None,
                    "spec_type_desc": description,
                }
            )
    return table(spark, "antibiotic", antibiotic_records), table(
        spark, "microbiologyevents", culture_records
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    tables = make_culture_tables(
        spark, [cultures for cultures, _ in SUSPICION_CASES.values()]
    )
    rows = suspicion_of_infection(*tables).orderBy("subject_id").collect()
    return dict(zip(SUSPICION_CASES, rows, strict=True))


@pytest.mark.parametrize("case", SUSPICION_CASES)
def test_suspicion_of_infection(verdicts, case):
    flag, suspicion_time, culture_time, specimen = SUSPICION_CASES[case][1]
    row = verdicts[case]
    assert row.suspected_infection == flag
    assert row.suspected_infection_time == (suspicion_time and at(suspicion_time))
    assert row.culture_time == (culture_time and at(culture_time))
    assert row.specimen == specimen


def test_custom_window_matches_date_only_cultures_by_whole_days(spark):
    cultures = [
        ["09 06:00"],
        ["09 05:59"],
        ["10 17:00"],
        ["10 17:01"],
        ["08"],
        ["07"],
        ["11"],
    ]
    window = CultureWindow(before_hours=30, after_hours=5)
    suspicion_df = suspicion_of_infection(*make_culture_tables(spark, cultures), window)
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            suspicion_df, "subject_id", "suspected_infection"
        )
    ]
    assert flags == [1, 0, 1, 0, 1, 0, 1]


def test_culture_window_rejects_zero_after_hours():
    with pytest.raises(ValueError):
        CultureWindow(after_hours=0)


def test_specimen_is_positive_if_any_organism_is_identified(spark):
    negative_results = [
        (90856, "NEGATIVE"),
        (80002, ""),
        (None, "A"),
        (80002, None),
        (None, None),
    ]
    specimens = [[result] for result in negative_results] + [
        negative_results,
        negative_results + [(80002, "A")],
    ]
    culture_records = [
        {
            "micro_specimen_id": specimen_id,
            "org_itemid": org_itemid,
            "org_name": org_name,
        }
        for specimen_id, specimen in enumerate(specimens)
        for org_itemid, org_name in specimen
    ]
    specimens_df = aggregate_specimens(
        table(spark, "microbiologyevents", culture_records)
    )
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            specimens_df, "micro_specimen_id", "positive_culture"
        )
    ]
    assert flags == [0, 0, 0, 0, 0, 0, 1]


def compute_onset_hours(spark, rule):
    """Return (onset hours after START, SOFA score) by stay for a set of boundary cases."""
    suspicions_and_scores = {
        1: ([0], {-48: 2}),
        2: ([0], {24: 2}),
        3: ([0], {-49: 5, 25: 5}),
        4: ([0], {0: 1, 1: None}),
        5: ([0], {-2: 2, 1: 9}),
        6: ([0, 240], {240: 3}),
        None: ([0], {0: 2}),
    }
    suspicions, scores = [], []
    for stay_id, (suspicion_hours, scores_by_hour) in suspicions_and_scores.items():
        for hours in suspicion_hours:
            suspicion_time = START + timedelta(hours=hours)
            suspicions.append(
                {"stay_id": stay_id, "suspected_infection_time": suspicion_time}
            )
        for hours, score in scores_by_hour.items():
            end_time = START + timedelta(hours=hours)
            scores.append(
                {"stay_id": stay_id, "endtime": end_time, "sofa_24hours": score}
            )
    suspicion_df = table(spark, "suspicion_of_infection", suspicions)
    cohort = build_sepsis_cohort(
        suspicion_df, table(spark, "sofa", scores), rule
    ).collect()
    return {
        r.stay_id: ((r.sofa_time - START) / timedelta(hours=1), r.sofa_score)
        for r in cohort
    }


def test_onset_is_first_qualifying_score_for_earliest_matched_suspicion(spark):
    assert compute_onset_hours(spark, OnsetRule()) == {
        1: (-48, 2),
        2: (24, 2),
        5: (-2, 2),
        6: (240, 3),
    }


def test_onset_rule_is_configurable(spark):
    rule = OnsetRule(min_score=4, before_hours=0, after_hours=25)
    assert compute_onset_hours(spark, rule) == {3: (25, 5), 5: (1, 9)}


def test_cohort_accepts_precomputed_suspicion_table(spark, awkward):
    suspicion_df = JOBS["suspected_infection"](spark, awkward)
    sofa_only_inputs = {"sofa": awkward / "sofa.parquet"}
    cohort_df = JOBS["onset_cohort"](spark, sofa_only_inputs, suspicion=suspicion_df)
    assert collect_sorted_rows(cohort_df) == collect_sorted_rows(
        JOBS["onset_cohort"](spark, awkward)
    )
