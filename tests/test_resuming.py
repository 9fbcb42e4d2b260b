"""Test restart recovery, idempotency and incremental loading for batch jobs."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from onsetflow.plans.cohort.tables import get_cohort_export_folder, get_cohort_table
from onsetflow.plans.ingest.deliveries import load_deliveries
from onsetflow.sources.csv_files import read_csv
from onsetflow.sources.schemas import SchemaError
from onsetflow.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.support import (
    JOBS,
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    at,
    query,
    override_inputs,
    collect_sorted_rows,
    run_with_restarts,
    get_reference_sql,
    write_tables,
)


def get_completed_writes(output_dir):
    return {
        marker.parent.relative_to(output_dir) for marker in output_dir.rglob("_SUCCESS")
    }


@pytest.mark.parametrize(
    ("job", "n_writes"),
    [
        ("onset_features_end_to_end", 4),
        ("suspicion_refresh", 2),
        ("onset_cohort_refresh", 5),
        ("vital_bins_upsert", 2),
    ],
)
def test_job_recovers_when_interrupted_after_each_write(
    spark, awkward, tmp_path, job, n_writes
):
    result = run_with_restarts(lambda: JOBS[job](spark, awkward, tmp_path))
    assert_tables_equal(result, query(awkward, get_reference_sql(job)))
    assert len(get_completed_writes(tmp_path)) == n_writes


def test_only_incomplete_or_stale_stages_are_rerun(spark, tmp_path):
    job = "onset_features_end_to_end"
    output_dir = tmp_path / "output"
    inputs = write_edge_case_tables(tmp_path / "inputs")

    def run_and_get_written_stages():
        previous_writes = get_completed_writes(output_dir)
        assert_tables_equal(
            JOBS[job](spark, inputs, output_dir), query(inputs, get_reference_sql(job))
        )
        return {
            path.parts[0] for path in get_completed_writes(output_dir) - previous_writes
        }

    all_stages = run_and_get_written_stages()
    next(output_dir.glob("onset_cohort/*/_SUCCESS")).unlink()
    assert run_and_get_written_stages() == {"onset_cohort"}
    write_edge_case_tables(inputs, seed=1)
    assert run_and_get_written_stages() == all_stages


def test_refreshed_cohort_matches_full_rebuild_and_export(spark, awkward, tmp_path):
    refreshed_store = Store(spark, tmp_path / "refreshed")
    rebuilt_store = Store(spark, tmp_path / "fresh")
    changes_df = JOBS["onset_cohort_refresh"](spark, awkward, refreshed_store.root)
    cohort_df = JOBS["onset_cohort"](spark, awkward, rebuilt_store.root)
    assert collect_sorted_rows(
        get_cohort_table(refreshed_store).read()
    ) == collect_sorted_rows(cohort_df)
    export_path = get_cohort_export_folder(rebuilt_store).history()[0].path
    assert collect_sorted_rows(
        read_csv(spark, export_path, cohort_df.schema)
    ) == collect_sorted_rows(cohort_df)
    change_log = collect_sorted_rows(
        refreshed_store.table("onset_cohort_changes").read(), "stay_id", "action"
    )
    assert set(
        collect_sorted_rows(
            changes_df.filter("action != 'unchanged'"), "stay_id", "action"
        )
    ) <= set(change_log)


@pytest.mark.parametrize(
    ("job", "table", "fresh_job"),
    [
        ("suspicion_refresh", "microbiologyevents", "suspected_infection"),
        ("vital_bins_upsert", "chartevents", "vital_bin_features"),
    ],
)
def test_incremental_loads_match_full_rebuild_and_skip_replays(
    spark, awkward, tmp_path, job, table, fresh_job
):
    source_table = pq.read_table(awkward / f"{table}.parquet")
    part_paths = [str(tmp_path / f"part-{index}.parquet") for index in range(3)]
    for index, part_path in enumerate(part_paths):
        pq.write_table(
            source_table.take(list(range(index, len(source_table), 3))), part_path
        )
    for index in (1, 2, 1):
        inputs = override_inputs(
            awkward, **{table: spark.read.parquet(*part_paths[:index])}
        )
        merged_df = JOBS[job](
            spark, inputs, tmp_path / "output", delivery=part_paths[index]
        )
    assert_tables_equal(
        merged_df.drop("changed", "action"),
        query(awkward, get_reference_sql(fresh_job)),
    )
    assert (
        sum("ledger" not in str(path) for path in get_completed_writes(tmp_path)) == 3
    )


def test_input_files_are_deduplicated_regardless_of_name_or_mtime(spark, tmp_path):
    def make_reading(value):
        return {
            "stay_id": 1,
            "itemid": 220045,
            "charttime": at("10"),
            "valuenum": value,
        }

    onsets = [{"stay_id": 1, "sofa_time": at("10 01:00")}]
    inputs = write_tables(
        tmp_path / "inputs", cohort=onsets, chartevents=[make_reading(80)]
    )
    (landing_dir := tmp_path / "delivery").mkdir()

    def write_and_upsert(filename, *values):
        pq.write_table(
            make_arrow_table("chartevents", map(make_reading, values)),
            landing_dir / filename,
        )
        job = partial(
            JOBS["vital_bins_upsert"],
            spark,
            inputs,
            tmp_path / "out",
            delivery=landing_dir,
        )
        return collect_sorted_rows(run_with_restarts(job), "count_val", "mean_val")

    assert write_and_upsert("a.parquet", 95, 95) == [(3, 90)]
    assert write_and_upsert("sent-again.parquet", 95, 95) == [(3, 90)]
    assert write_and_upsert("b.parquet", 130) == [(4, 100)]


@pytest.mark.parametrize("job", ["source_files_load"])
def test_rejects_changed_input_for_existing_output(spark, tmp_path, job):
    reading = {"stay_id": 1, "itemid": 220045, "charttime": at("10"), "valuenum": 80}
    write_tables(
        tmp_path, chartevents=[reading], antibiotic=[], microbiologyevents=[], sofa=[]
    )
    JOBS[job](spark, tmp_path, tmp_path / "out")
    write_tables(tmp_path, chartevents=[reading, reading])
    with pytest.raises(ValueError, match="has changed"):
        JOBS[job](spark, tmp_path, tmp_path / "out")


def test_missing_column_fails_job_before_any_write(spark, awkward, tmp_path):
    chart_table = pq.read_table(awkward / "chartevents.parquet").rename_columns(
        {"valuenum": "value"}
    )
    pq.write_table(chart_table, tmp_path / "chart.parquet")
    inputs = override_inputs(awkward, chartevents=tmp_path / "chart.parquet")
    with pytest.raises(SchemaError, match="valuenum"):
        JOBS["vital_bin_features"](spark, inputs, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_late_arriving_earlier_culture_can_delete_onset(spark, tmp_path):
    def make_culture(specimen_id, chart_day, store_day):
        return {
            "micro_specimen_id": specimen_id,
            "subject_id": 1,
            "spec_type_desc": "URINE",
            "chartdate": at(chart_day),
            "charttime": at(f"{chart_day} 13:00"),
            "storetime": at(store_day),
        }

    inputs = write_tables(
        tmp_path / "inputs",
        antibiotic=[{"subject_id": 1, "stay_id": 1, "starttime": at("10 12:00")}],
        microbiologyevents=[make_culture(1, "09", "10"), make_culture(2, "07", "15")],
        sofa=[
            {
                "stay_id": 1,
                "starttime": at("10"),
                "endtime": at("10"),
                "sofa_24hours": 2,
            }
        ],
    )
    changes_df = JOBS["onset_cohort_refresh"](spark, inputs, tmp_path)
    assert collect_sorted_rows(changes_df, "stay_id", "action") == [(1, "deleted")]
    assert get_cohort_table(Store(spark, tmp_path)).read().isEmpty()


def test_cohort_csv_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run = collect_sorted_rows(JOBS["cohort_csv_upsert"](spark, awkward, tmp_path))
    second_run = collect_sorted_rows(
        JOBS["cohort_csv_upsert"](spark, awkward, tmp_path)
    )
    assert_rows_equal(
        second_run,
        [(stay_id, time, time, "unchanged") for stay_id, time, _, _ in first_run],
    )


def test_csv_import_quarantines_invalid_rows(spark, tmp_path):
    csv_path = tmp_path / "onsets.csv"
    csv_path.write_text(
        "line_id,stay_id,sofa_time\n1,7,2150-01-10\n2, 7.0,2150-01-10\n3,8,\n"
    )
    JOBS["cohort_csv_import"](spark, {}, tmp_path, csv=csv_path)
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.table("imported_cohort").read()) == [(7, at("10"))]
    assert collect_sorted_rows(store.table("quarantine/cohort_csv").read()) == [
        (2, " 7.0", "2150-01-10", None, "bad_stay_id"),
        (3, "8", None, None, "bad_sofa_time"),
    ]


def test_csv_import_allows_extra_columns_but_rejects_wrong_field_counts(
    spark, tmp_path
):
    csv_path = tmp_path / "onsets.csv"
    lines = [
        "sofa_time,sepsis3,stay_id",
        "2150-01-10,true,7",
        "2150-01-11",
        "2150-01-12,,8,001",
    ]
    csv_path.write_text("\r\n".join(lines))
    imported_df = JOBS["cohort_csv_import"](spark, {}, csv=csv_path)
    statuses = dict(collect_sorted_rows(imported_df, "stay_id", "status"))
    assert statuses == {7: "ok", None: "bad_line", 8: "bad_line"}


def test_each_input_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "delivery"
    store = Store(spark, tmp_path / "loaded")
    landing_dir.mkdir()

    def write_and_load(filename, text):
        (landing_dir / filename).write_text(text)
        return collect_sorted_rows(
            load_deliveries(store, {"cohort": str(landing_dir)})["cohort"], "stay_id"
        )

    assert write_and_load("a.csv", "stay_id,sofa_time\n1,\n1,\n") == [(1,), (1,)]
    assert write_and_load("b.csv", "stay_id,sofa_time\n2,\n") == [(1,), (1,), (2,)]
    with pytest.raises(StreamingQueryException):
        write_and_load("c.csv", "stay_id\n3\n")
    assert write_and_load("c.csv", "stay_id,sofa_time\n3,\n") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_invalid_rows_are_quarantined_with_failed_rule(spark, awkward, tmp_path):
    report_df = JOBS["input_validation_report"](spark, awkward, tmp_path)
    quarantined_df = Store(spark, tmp_path).table("quarantine/antibiotic").read()
    expected_sql = """
        SELECT *, if(starttime IS NULL, 'antibiotic_no_start', 'antibiotic_backwards') AS rule
        FROM antibiotic WHERE starttime IS NULL OR stoptime < starttime
    """
    assert_tables_equal(quarantined_df, query(awkward, expected_sql))
    assert all(
        n_failed > 0 for (n_failed,) in collect_sorted_rows(report_df, "n_failed")
    )


def test_examples_are_partitioned_by_split(spark, awkward, tmp_path):
    examples_df = JOBS["multitask_examples"](spark, awkward, tmp_path)
    (partition_dir,) = tmp_path.glob("multitask_examples/*/split=test")
    partition_rows = collect_sorted_rows(
        spark.read.parquet(str(partition_dir)), "point_id"
    )
    assert partition_rows == collect_sorted_rows(
        examples_df.filter("subject_id % 5 = 0"), "point_id"
    )
