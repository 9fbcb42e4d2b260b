"""Tests for trailing-window aggregates of vital signs. All readings are synthetic."""

import re
from datetime import timedelta

import numpy as np
import pytest

from onsetflow.codes import VITAL_ITEMS
from onsetflow.operators import sliding
from tests.support import (
    JOBS,
    MULTI_PARTITION_CONF,
    assert_tables_equal,
    at,
    query,
    settings,
    get_reference_sql,
    write_tables,
)

JOB = "trailing_vital_features"
MINUTE = timedelta(minutes=1)
VITAL_ITEM_IDS = [codes[0] for codes in VITAL_ITEMS.values()]


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **MULTI_PARTITION_CONF}
    ):
        yield


@pytest.mark.parametrize("tasks", [10, 20])
def test_partition_count_scales_with_chartevents_size(
    spark, awkward, tasks, monkeypatch
):
    size_bytes = (awkward / "chartevents.parquet").stat().st_size
    monkeypatch.setattr(sliding, "_EVENT_BYTES_PER_TASK", size_bytes // tasks + 1)
    plan = JOBS[JOB](spark, awkward)._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"hashpartitioning\(.*_block#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    # Expect shuffles for the readings, both sides of the cell-to-point join, and the sweeps.
    assert len(partition_counts) >= 4 and set(partition_counts) == {str(tasks)}


@pytest.mark.parametrize("bytes_per_task", [500, 1 << 30])
def test_nulls_duplicates_and_boundaries_match_reference(
    spark, tmp_path, bytes_per_task, monkeypatch
):
    monkeypatch.setattr(sliding, "_EVENT_BYTES_PER_TASK", bytes_per_task)
    rng = np.random.default_rng(0)
    readings = [
        {
            "stay_id": stay_id or None,
            "itemid": VITAL_ITEM_IDS[item_idx],
            "valuenum": value or None,
        }
        | {"charttime": at("01") + 10 * step * MINUTE if step else None}
        for stay_id, item_idx, value, step in rng.integers(
            [4, 7, 20, 500], size=(1200, 4)
        ).tolist()
    ]
    points = [
        {
            "point_id": point_id,
            "stay_id": stay_id or None,
            "t": at("01") + 10 * step * MINUTE,
        }
        for point_id, (stay_id, step) in enumerate(
            rng.integers([5, 600], size=(150, 2)).tolist() * 2
        )
    ]
    points.append({"point_id": len(points), "stay_id": 1})
    inputs = write_tables(
        tmp_path, chartevents=readings + readings[:300], prediction_points=points
    )
    assert_tables_equal(JOBS[JOB](spark, inputs), query(inputs, get_reference_sql(JOB)))
