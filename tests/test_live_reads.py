"""Test how often the streaming vital jobs scan their data. All readings are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from onsetflow.operators.changes import NEW_KEY
from onsetflow.sources import store
from onsetflow.sources.store import Store
from onsetflow.streaming.feeds import TriggerConfig
from tests.support import (
    JOBS,
    make_arrow_table,
    at,
    make_dataframe,
    collect_sorted_rows,
)

# (stay_id, charttime, heart rate). Includes duplicates, late data, null values and null stay IDs.
MICRO_BATCHES = [
    [
        (1, "10 10:00", 80),
        (1, "10 12:00", 100),
        (2, "10 10:00", 60),
        (None, "10 10:00", 1),
    ],
    [
        (1, "10 11:00", 95),
        (1, "10 12:05", 90),
        (1, "10 12:05", 90),
        (None, "10 10:01", 2),
    ],
    [(1, "10 12:10", 70), (2, "11 10:00", 65), (2, "11 11:00", None), (2, None, 3)],
]


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(monkeypatch):
    monkeypatch.setattr(store, "_SMALL_TABLE_BYTES", 0)


def run(spark, base_dir, job):
    """Run a streaming job with one micro-batch per input file."""
    source_dir = base_dir / "chartevents.parquet"
    source_dir.mkdir()
    for batch_id, batch in enumerate(MICRO_BATCHES):
        readings = [
            {
                "stay_id": stay_id,
                "charttime": time and at(time),
                "itemid": 220045,
                "valuenum": value,
            }
            for stay_id, time, value in batch
        ]
        pq.write_table(
            make_arrow_table("chartevents", readings),
            source_dir / f"{batch_id}.parquet",
        )
        os.utime(source_dir / f"{batch_id}.parquet", (batch_id, batch_id))
    return JOBS[job](
        spark, base_dir, base_dir / "output", pace=TriggerConfig(max_bytes=1)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_file_scans(df):
    return get_executed_plan(df).count("FileScan")


@pytest.mark.parametrize("room", [0, 100])
def test_read_merges_flagged_unflagged_and_compacted_upserts(
    spark, tmp_path, room, monkeypatch
):
    monkeypatch.setattr(store, "_MAX_BROADCAST_KEYS", room)
    target_table = Store(spark, tmp_path).table("values", ["id"])
    schema = "id long, value long"
    flagged_schema = f"{schema}, {NEW_KEY} boolean"
    target_table.upsert(
        make_dataframe(spark, [(1, 1), (2, 1), (3, 1), (None, 1)], schema)
    )
    target_table.upsert(make_dataframe(spark, [(1, 2), (2, 2)], schema))
    target_table.upsert(
        make_dataframe(
            spark, [(1, 3, False), (4, 3, True), (None, 3, False)], flagged_schema
        )
    )
    expected = [(1, 3), (2, 2), (3, 1), (4, 3), (None, 3)]
    assert (
        collect_sorted_rows(Store(spark, tmp_path).table("values").read()) == expected
    )
    target_table.compact()
    target_table.upsert(make_dataframe(spark, [(5, 4, True)], flagged_schema))
    assert set(collect_sorted_rows(target_table.read())) == {*expected, (5, 4)}
