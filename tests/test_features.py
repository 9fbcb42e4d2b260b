"""Test binned, fused and gridded features against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import col

from onsetflow.plans.cohort.tables import read_onsets
from onsetflow.plans.features.fusion import Signal
from onsetflow.sources.inputs import read_input
from tests.support import JOBS, assert_rows_equal, at, collect_sorted_rows, table

HEART_RATES = {
    "09 23:59": 70,
    "10 00:00": 72,
    "10 10:00": 80,
    "10 10:05": 90,
    "10 10:10": 100,
    "10 12:00": 110,
    "10 12:01": 120,
}
ARTERIAL_PRESSURES = {"10 10:01": 100, "10 10:06": 110, "10 11:00": 301}
CUFF_PRESSURES = {"10 10:10": 130, "10 11:02": 300}


def make_stay_inputs(spark, series_by_item):
    """Build inputs for one stay with onset at noon on the 10th, from values by item and time."""
    readings = [
        {"stay_id": 1, "itemid": item_id, "charttime": at(time), "valuenum": value}
        for item_id, series in series_by_item.items()
        for time, value in series.items()
    ]
    onsets = [
        {"stay_id": 1, "sofa_time": at(time)} for time in ("10 12:00", "10 12:00", "11")
    ]
    return {
        "cohort": table(spark, "cohort", onsets),
        "chartevents": table(spark, "chartevents", readings),
    }


@pytest.fixture(scope="module")
def inputs(spark):
    return make_stay_inputs(
        spark, {220045: HEART_RATES, 220050: ARTERIAL_PRESSURES, 220179: CUFF_PRESSURES}
    )


def test_bins_cover_lookback_and_lag_across_gaps(spark, inputs):
    features_df = JOBS["vital_bin_features"](spark, inputs, items={"pulse": [220045]})
    columns = [
        "bin_start",
        "count_val",
        "mean_val",
        "std_val",
        "slope",
        "minutes_from_onset",
    ]
    assert_rows_equal(
        collect_sorted_rows(
            features_df, "vital", *columns, "prev_last_val", "delta_last"
        ),
        [
            ("pulse", at("10 00:00"), 1, 72.0, None, None, -720, None, None),
            ("pulse", at("10 10:00"), 3, 90.0, 10.0, 20 / 600, -110, 72.0, 28.0),
            ("pulse", at("10 12:00"), 1, 110.0, None, None, 0, 100.0, 10.0),
        ],
    )


@pytest.mark.parametrize(
    ("minutes", "start", "end"),
    [(25, "10:50", "11:00"), (7, "10:49", "10:56"), (90, "10:00", "11:00")],
)
def test_bins_restart_every_hour(spark, minutes, start, end):
    inputs = make_stay_inputs(spark, {220045: {"10 10:55": 80}})
    features_df = JOBS["vital_bin_features"](spark, inputs, bin_minutes=minutes)
    assert collect_sorted_rows(features_df, "bin_start", "bin_end") == [
        (at(f"10 {start}"), at(f"10 {end}"))
    ]


def test_plausible_arterial_readings_take_precedence_over_cuff(spark, inputs):
    columns = [
        "bin_start",
        "vital_source_type",
        "count_val",
        "mean_val",
        "std_val",
        "slope",
    ]
    fused_df = JOBS["fused_sbp_features"](spark, inputs)
    assert_rows_equal(
        collect_sorted_rows(fused_df, *columns, "minutes_from_onset", "delta_last"),
        [
            (at("10 10:00"), 1, 2, 105.0, math.sqrt(50), 10 / 300, 114, None),
            (at("10 11:00"), 2, 1, 300.0, None, None, 58, 190.0),
        ],
    )


@pytest.mark.parametrize(
    ("arterial", "cuff", "sources"),
    [
        ([], [220179], [2, 2]),
        ([220179], [220179], [1, 1]),
        ([220050], [], [1]),
        ([], [], []),
    ],
)
def test_item_lists_may_be_empty_or_overlap(spark, inputs, arterial, cuff, sources):
    fused_df = JOBS["fused_sbp_features"](
        spark, inputs, signal=Signal("x", arterial, cuff, 300)
    )
    assert [
        source for (source,) in collect_sorted_rows(fused_df, "vital_source_type")
    ] == sources


def test_fused_features_honour_lookback_and_bin_size(spark, inputs):
    fused_df = JOBS["fused_sbp_features"](
        spark, inputs, lookback_hours=1, bin_minutes=240
    )
    assert collect_sorted_rows(fused_df, "bin_start", "last_val") == [
        (at("10 08:00"), 300.0)
    ]


def test_vital_bins_count_clock_boundaries_and_fused_bins_use_elapsed_time(spark):
    inputs = make_stay_inputs(
        spark, {220179: {"10 11:59:00.9": 100, "10 11:59:02.1": 110}}
    )
    columns = ("slope", "minutes_from_onset")
    assert collect_sorted_rows(JOBS["vital_bin_features"](spark, inputs), *columns) == [
        (5.0, -1)
    ]
    assert collect_sorted_rows(JOBS["fused_sbp_features"](spark, inputs), *columns) == [
        (10.0, 0)
    ]


@pytest.mark.parametrize(
    ("options", "n_steps", "means"),
    [
        ({}, 49, {-720: 72, -120: 90, 0: 115}),
        ({"include_onset_bin": False}, 48, {-720: 72, -120: 90}),
        ({"lookback_hours": 2, "bin_minutes": 50}, 3, {-120: 90, -20: 115}),
        (
            {"lookback_hours": 2, "bin_minutes": 50, "include_onset_bin": False},
            2,
            {-120: 90},
        ),
    ],
)
def test_grid_includes_every_time_step(spark, inputs, options, n_steps, means):
    grid_df = JOBS["vital_grid"](spark, inputs, **options)
    steps = collect_sorted_rows(grid_df, "minutes_from_onset", "heart_rate_mean")
    assert len(steps) == n_steps
    assert {minutes: mean for minutes, mean in steps if mean is not None} == means


@pytest.mark.parametrize(
    "job", ["vital_bin_features", "fused_sbp_features", "grid_forward_fill"]
)
def test_post_onset_readings_do_not_leak_into_features(spark, awkward, job):
    chart_df = read_input(spark, awkward, "chartevents").join(
        read_onsets(spark, awkward), "stay_id"
    )
    up_to_onset_df = chart_df.filter(col("charttime") <= col("onset_time")).repartition(
        3
    )
    inputs = {"cohort": awkward / "cohort.parquet", "chartevents": up_to_onset_df}
    assert_rows_equal(
        collect_sorted_rows(JOBS[job](spark, inputs)),
        collect_sorted_rows(JOBS[job](spark, awkward)),
    )


def test_features_are_written_sorted_by_key(spark, awkward):
    files = sorted(JOBS["vital_bin_features"](spark, awkward).inputFiles())
    keys = [
        tuple(row[:3]) for file in files for row in spark.read.parquet(file).collect()
    ]
    assert keys == sorted(keys)
