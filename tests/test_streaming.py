"""Tests for streaming jobs with restarts, retried batches and late-arriving data."""

import time
from itertools import count

import pyarrow.parquet as pq
import pytest

from onsetflow.sources import store
from onsetflow.streaming.feeds import TriggerConfig
from tests.support import (
    JOBS,
    make_arrow_table,
    assert_tables_equal,
    at,
    query,
    collect_sorted_rows,
    run_with_restarts,
    get_reference_sql,
)

STREAMING_JOBS = [
    name for name in JOBS if name.startswith("stream_") and get_reference_sql(name)
]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_job_matches_reference_when_restarted_after_every_write(
    spark, awkward, tmp_path, job
):
    result = run_with_restarts(
        lambda: JOBS[job](spark, awkward, tmp_path, pace=TriggerConfig(batches=2))
    )
    assert_tables_equal(result, query(awkward, get_reference_sql(job)))
    assert len(list(tmp_path.glob("*/progress/commits/[0-9]*"))) >= 2


class StreamingInputs:
    """Input directories that a test adds files to between runs of a streaming job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inputs = base_dir / "inputs"
        self.output = base_dir / "output"
        self.numbers = count()

    def deliver(self, table, *records):
        table_dir = self.inputs / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it so the stream never reads a partial file.
        pq.write_table(make_arrow_table(table, records), table_dir / ".incoming")
        (table_dir / ".incoming").rename(table_dir / f"{next(self.numbers)}.parquet")

    def chart(self, item_id, values, store_time=None, stay_id=1):
        common_fields = {
            "stay_id": stay_id,
            "itemid": item_id,
            "storetime": store_time and at(store_time),
        }
        readings = [
            {**common_fields, "charttime": at(t), "valuenum": v}
            for t, v in values.items()
        ]
        self.deliver("chartevents", *readings)

    def run(self, job, *columns):
        return sorted(
            collect_sorted_rows(
                JOBS[job](self.spark, self.inputs, self.output), *columns
            )
        )


@pytest.fixture
def ward(spark, tmp_path):
    return StreamingInputs(spark, tmp_path)
