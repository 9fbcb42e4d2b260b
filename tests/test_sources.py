"""Tests for input readers, stored tables, CSV files and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error

from onsetflow.sources.csv_files import create_csv_writer, read_csv
from onsetflow.sources.files import compute_fingerprint
from onsetflow.sources.inputs import read_validated_inputs, read_input
from onsetflow.sources.schemas import SchemaError
from onsetflow.sources.scratch import get_scratch_dir
from onsetflow.sources.store import Store, Table
from tests.support import (
    at,
    make_dataframe,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, rows, "key long, value string")


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that reopens the same keyed table on each call, as another job would."""
    return lambda: Store(spark, tmp_path / "with space").table("pairs", ["key"])


def test_replace_overwrites_existing_rows(stored, pairs):
    stored().replace(pairs((1, "a"), (2, "b")))
    stored().upsert(pairs((3, "c")))
    stored().replace(pairs((2, "new")))
    assert collect_sorted_rows(stored().read()) == [(2, "new")]


def test_upserts_insert_update_and_delete(stored, pairs):
    stored().replace(pairs((1, "a"), (2, "b"), (3, "c")))
    stored().upsert(
        pairs((1, "x"), (2, None), (4, "d")), "first", delete=isnull("value")
    )
    stored().upsert(pairs((1, "y"), (4, None)), "second", delete=isnull("value"))
    assert collect_sorted_rows(stored().read()) == [(1, "y"), (3, "c")]
    assert collect_sorted_rows(stored().read(before="second")) == [
        (1, "x"),
        (3, "c"),
        (4, "d"),
    ]
    assert collect_sorted_rows(Table(stored().spark, stored().folder.path).read()) == [
        (1, "y"),
        (3, "c"),
    ]


@pytest.mark.parametrize("n_wanted", [0, 1, 5_000, 6_000])
def test_lookup_supports_any_number_of_keys(spark, stored, n_wanted):
    stored().replace(spark.range(10_000).toDF("key"))
    keys_df = spark.range(n_wanted).toDF("key")
    assert collect_sorted_rows(
        stored().read(matching=keys_df.union(keys_df))
    ) == collect_sorted_rows(keys_df)


def test_tagged_upsert_is_idempotent_after_compaction(stored, pairs):
    stored().upsert(pairs((1, "a")), "batch.1")
    stored().upsert(pairs((1, "b"), (2, "b")), "batch.11")
    stored().compact()
    stored().upsert(pairs((1, "repeated")), "batch.1")
    assert collect_sorted_rows(stored().read()) == [(1, "b"), (2, "b")]
    assert all("compacted" in file for file in stored().read().inputFiles())


def test_compaction_skips_large_base_until_deltas_grow(spark, stored, pairs):
    writer = Table(spark, stored().folder.path, ["key"], sole_writer=True)
    base_df = spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    base_files = set(writer.replace(base_df).inputFiles())
    for n in range(6):
        writer.upsert(
            pairs((n, None), (6, f"v{n}")), f"batch.{n}", delete=isnull("value")
        )
        writer.compact(max_versions=2)
    assert len(writer.folder.history()) == 4
    for table in (writer, Table(spark, writer.folder.path)):
        assert base_files < set(table.read().inputFiles())
        assert collect_sorted_rows(table.read().filter("key < 7")) == [(6, "v5")]
        assert collect_sorted_rows(
            table.read(before="batch.5").filter("key < 7"), "key"
        ) == [(5,), (6,)]
    assert spark.read.parquet(writer.folder.history()[0].path).count() == 7

    writer.upsert(base_df.withColumn("key", col("key") + 20_000))
    writer.compact(max_versions=2)
    assert base_files.isdisjoint(writer.read().inputFiles())
    assert stored().read().count() == 40_000 - 6


def test_compaction_keeps_every_appended_row(spark, tmp_path, pairs):
    log_table = Store(spark, tmp_path).table("log")
    log_table.replace(
        spark.range(1, 20_001).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for _ in range(3):
        log_table.append(pairs((0, "again")))
        log_table.compact(max_versions=2)
    reloaded_df = Store(spark, tmp_path).table("log").read()
    assert (reloaded_df.count(), reloaded_df.filter("key = 0").count()) == (20_003, 3)


@pytest.mark.parametrize(
    "times", [[], [None], [None, at("01 23:59"), at("02"), at("03")]]
)
def test_daily_partitions_are_readable_without_specifying_time_column(
    spark, tmp_path, times
):
    df = make_dataframe(spark, enumerate(times), "id long, time timestamp_ntz")
    log_table = Store(spark, tmp_path).table("log", time="time")
    for _ in range(2):
        log_table.append(df)
    log_table.compact()
    assert len(list(tmp_path.glob("log/*-compacted/_day=*"))) == len(times)
    assert collect_sorted_rows(
        Store(spark, tmp_path).table("log").read()
    ) == collect_sorted_rows(df.union(df))

    log_table.append(df)
    recent_df = Store(spark, tmp_path).table("log").read(since=lit(at("02").date()))
    assert recent_df.count() == 3 * sum(
        time is None or time >= at("02") for time in times
    )


def test_failed_write_preserves_existing_data(stored, pairs):
    stored().replace(pairs((1, "old")))
    with pytest.raises(PySparkException):
        failing_df = pairs((1, "")).withColumn(
            "value", raise_error("value").cast("string")
        )
        stored().upsert(failing_df, "delivery")
    assert collect_sorted_rows(stored().read()) == [(1, "old")]
    stored().upsert(pairs((1, "new")), "delivery")
    assert collect_sorted_rows(stored().read()) == [(1, "new")]


def test_replace_preserves_unrelated_files_in_table_directory(stored, pairs):
    stored().replace(pairs((1, "a")))
    unrelated_file = Path(stored().folder.path) / "readme.txt"
    unrelated_file.write_text("keep")
    stored().replace(pairs((1, "b")))
    assert unrelated_file.read_text() == "keep"
    assert collect_sorted_rows(stored().read()) == [(1, "b")]


def test_invalid_table_operations_raise(stored, pairs):
    with pytest.raises(FileNotFoundError):
        stored().read()
    with pytest.raises(ValueError):
        stored().append(pairs((1, "a")))
    with pytest.raises(ValueError):
        stored().upsert(pairs((1, "a")), "../elsewhere")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case values chosen to stress CSV serialization.
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\N",
        'x\\"',
        "l\nf",
        "c\r\nl",
        "\r",
        "#é漢",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    times = [None, at("10 01:02:03.000001"), at("10 02:30").replace(year=2024, month=3)]
    rows = [
        (text, number, time) for text in texts for number in numbers for time in times
    ]
    original_df = make_dataframe(
        spark, rows, "text string, number double, time timestamp_ntz"
    )
    path = Store(spark, tmp_path).folder("csv").write(create_csv_writer(original_df))
    assert collect_sorted_rows(
        read_csv(spark, path, original_df.schema)
    ) == collect_sorted_rows(original_df)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"stay_id": [1]}, "lacks the columns sofa_time"),
        ({"stay_id": ["1"], "sofa_time": [at("10")]}, "stay_id is string, not bigint"),
    ],
)
def test_files_are_validated_against_declared_schema(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), tmp_path / "cohort.parquet")
    with pytest.raises(SchemaError, match=complaint):
        read_validated_inputs(spark, tmp_path, "cohort")


def test_dataframe_input_casts_invalid_values_to_null(spark):
    rows = [("x", "7", "2150-01-10 12:00:00"), ("y", "n/a", "soon")]
    raw_df = make_dataframe(
        spark, rows, "extra string, stay_id string, sofa_time string"
    )
    typed_df = read_input(spark, {"cohort": raw_df}, "cohort")
    assert collect_sorted_rows(typed_df) == [(7, at("10 12:00")), (None, None)]


def test_fingerprint_changes_when_input_files_change(spark, tmp_path, pairs):
    input_dir = write_tables(tmp_path / "with space", cohort=[])

    def get_fingerprint():
        return compute_fingerprint(read_input(spark, input_dir, "cohort"))

    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    write_tables(input_dir, cohort=[{"stay_id": 1}])
    assert get_fingerprint() != initial_fingerprint
    assert compute_fingerprint(pairs((1, "a"))) != compute_fingerprint(pairs((1, "a")))


def test_store_root_defaults_to_unique_checkpoint_subdirectory(spark, tmp_path):
    conf_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, conf_overrides), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert Path(Store(spark).root).parent == tmp_path
        assert Store(spark).root != Store(spark).root


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
