"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from onsetflow.operators.joins import lookup_join, bloom_prefilter
from onsetflow.plans.cohort.tables import read_onsets
from onsetflow.plans.features.bins import compute_vital_features
from onsetflow.plans.features.fusion import compute_fused_features
from onsetflow.plans.features.grid import Grid, compute_dense_means
from onsetflow.plans.features.readings import join_within_lookback, get_vital_readings
from onsetflow.sources.inputs import read_inputs
from tests.support import JOBS, at, collect_sorted_rows, settings, get_reference_sql

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
DISALLOWED_PLAN_NODES = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
EXACT_BATCH_JOBS = [
    name for name in JOBS if get_reference_sql(name) and not name.startswith("stream_")
]


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", EXACT_BATCH_JOBS)
def test_exact_jobs_avoid_python_udfs_and_cartesian_joins(
    spark, awkward, job, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        return lambda df: plans.append(get_executed_plan(df)) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    plans.append(get_executed_plan(JOBS[job](spark, awkward)))
    assert not any(map(DISALLOWED_PLAN_NODES.search, plans))


def test_trailing_windows_share_one_chartevents_scan(spark, awkward):
    features_df = JOBS["trailing_vital_features"](spark, awkward)
    features_df.collect()
    final_plan = get_executed_plan(features_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("chartevents.parquet"), final_plan.count(" Window ")) == (
        1,
        2,
    )


@pytest.mark.parametrize("kind", ["binned", "fused", "grid"])
def test_features_scan_chartevents_once_with_pushdown_and_pruning(spark, awkward, kind):
    chart_df, specs_df = read_inputs(spark, awkward, "chartevents", "signal_specs")
    onsets_df = read_onsets(spark, awkward)
    features_by_kind = {
        "binned": compute_vital_features(onsets_df, get_vital_readings(chart_df)),
        "fused": compute_fused_features(onsets_df, chart_df, specs_df),
        "grid": compute_dense_means(onsets_df, chart_df, Grid()),
    }
    plan = get_executed_plan(features_by_kind[kind])
    (scan,) = [line for line in plan.splitlines() if "chartevents.parquet" in line]
    assert "In(itemid" in scan.partition("PushedFilters")[2]
    assert "storetime" not in scan
    assert re.search(r"hashpartitioning\(stay_id#\w+, _block", plan)
    assert not DISALLOWED_PLAN_NODES.search(plan)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 300_000, 3).select(col("id").cast("int"))
    filtered_df = bloom_prefilter(spark.range(300_000), keys_df, ["id"])
    n_matches, n_rows = filtered_df.agg(
        count_if(col("id") % 3 == 0), count("*")
    ).first()
    assert n_matches == 100_000 and n_rows < 100_100


def test_readings_far_from_onset_are_not_shuffled(spark, sample):
    (chart_df,) = read_inputs(spark, sample, "chartevents")
    readings_df = get_vital_readings(chart_df)
    onsets_df = read_onsets(spark, sample)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        rows_without_prefilter = collect_sorted_rows(
            join_within_lookback(readings_df, onsets_df, "onset_time")
        )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookback_df = join_within_lookback(readings_df, onsets_df, "onset_time")
        assert collect_sorted_rows(lookback_df) == rows_without_prefilter
    node = lookback_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    n_shuffled = node.metrics().apply("shuffleRecordsWritten").value()
    assert len(rows_without_prefilter) <= n_shuffled < readings_df.count() / 3


def test_lookup_join_supports_aqe_skew_splitting(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)
