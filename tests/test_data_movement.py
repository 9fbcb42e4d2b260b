"""Tests for the shuffle, sort and write behavior of large jobs. All note texts are synthetic."""

import gzip
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnull

from onsetflow.functions.measures import total
from onsetflow.plans.features import bins
from onsetflow.plans.features.readings import get_vital_readings
from onsetflow.plans.ingest.deliveries import export_csv_delivery, load_deliveries
from onsetflow.plans.risk.linear import LinearModel, RiskTerm
from onsetflow.sources import store
from onsetflow.sources.store import Store, Table
from onsetflow.streaming.feeds import StreamingJob, TriggerConfig
from onsetflow.streaming.risk import update_risk_history
from tests.support import (
    at,
    make_dataframe,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
    get_shuffle_columns,
    table,
    write_tables,
)

MINUTE = timedelta(minutes=1)
SEGMENT_COLUMNS = (
    "stay_id long, charttime timestamp_ntz, storetime timestamp_ntz, note_id long,"
    " section_no int, notes_sum long, notes_mass long"
)


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_heart_rate_records(minutes):
    base_record = {"stay_id": 1, "itemid": 220045, "valuenum": 95}
    return [
        {**base_record, "charttime": at("01") + minute * MINUTE} for minute in minutes
    ]


def test_table_read_shuffles_only_rewritten_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_SMALL_TABLE_BYTES", 0)
    risks_table = Store(spark, tmp_path).table("risks", ["id", "target"])
    schema, risks = "id long, target string, risk long", {}
    for changes in (
        {(n, t): n for n in range(500) for t in "ab"},
        {(1, "a"): 7, (2, "b"): None},
    ):
        changes_df = make_dataframe(
            spark, [(*key, risk) for key, risk in changes.items()], schema
        )
        risks_table.upsert(changes_df, delete=isnull("risk"))
        risks |= changes
    expected = [(*key, risk) for key, risk in risks.items() if risk is not None]
    assert sorted(collect_sorted_rows(risks_table.read())) == expected
    assert 0 < count_shuffled_rows(spark, risks_table.read, "target") <= 6


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffle columns of every DataFrame a test checkpoints or collects via Arrow."""
    shuffle_columns = []
    dataframe_cls = type(spark.range(0))

    def record_shuffles(action):
        return lambda df: shuffle_columns.extend(get_shuffle_columns(df)) or action(df)

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, record_shuffles(getattr(dataframe_cls, name))
        )
    return shuffle_columns


@pytest.fixture
def notes_and_vectors(spark):
    notes = [
        {"note_id": 1, "text": "Fever fever cough rash. Odd fever! 12. Rash, new."}
    ]
    embeddings = {"fever": [4, 0], "cough": [0, 4], "rash": [8, 8], "unused": [1, 1]}
    vectors = [{"word": word, "vector": vector} for word, vector in embeddings.items()]
    return table(spark, "notes", notes), table(spark, "word_vectors", vectors)


@pytest.fixture
def series_tables(spark, tmp_path):
    output_store = Store(spark, tmp_path)
    return output_store.table("bins", ["id", "time"], "time"), output_store.table(
        "totals", ["id"]
    )


def write_batch(spark, output_dir, days):
    rows = [(1, at("01") + timedelta(days=day), day) for day in days]
    batch_df = make_dataframe(spark, rows, "id long, time timestamp_ntz, value long")
    return Store(spark, output_dir).table("delivered").replace(batch_df)


@pytest.mark.parametrize(("chosen", "expected"), [("1g", 16 << 20), ("4096", 4096)])
def test_stream_caps_split_size_and_preserves_session_conf(
    spark, tmp_path, chosen, expected
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed = set()
    input_dir = write_tables(
        tmp_path / "inputs", chartevents=make_heart_rate_records([0])
    )
    job = StreamingJob(spark, input_dir, tmp_path / "output", "job", TriggerConfig())
    with settings(spark, {conf_key: chosen}):
        job.run(
            job.feed("chartevents"),
            lambda df, _: observed.add(df.sparkSession.conf.get(conf_key)),
        )
        assert (observed, spark.conf.get(conf_key)) == ({str(expected)}, chosen)


def test_read_matching_many_ids_does_not_shuffle_table(spark, tmp_path):
    bins_table = Store(spark, tmp_path).table("bins")
    bins_table.append(spark.range(20_000).withColumn("value", col("id") + 1))
    matched_df = bins_table.read(matching=spark.range(0, 20_000, 2))
    assert not any("value" in columns for columns in get_shuffle_columns(matched_df))
    assert sorted(collect_sorted_rows(matched_df)) == [
        (n, n + 1) for n in range(0, 20_000, 2)
    ]


@pytest.mark.parametrize("days", [5, 20])
def test_binning_partition_count_scales_with_stay_length(spark, days, monkeypatch):
    monkeypatch.setattr(bins, "_SORTED_ROWS_PER_TASK", 2 * 288)
    chart_df = table(
        spark, "chartevents", make_heart_rate_records(range(0, days * 1440, 5))
    )
    binned_df = bins.aggregate_stay_bins(get_vital_readings(chart_df), [45, 60])
    assert binned_df.rdd.getNumPartitions() == days
    counts_df = binned_df.groupBy("bin_minutes", "count_val").count()
    assert collect_sorted_rows(counts_df) == [(45, 9, 32 * days), (60, 12, 24 * days)]


def test_delivery_round_trips_as_compressed_csv(spark, tmp_path):
    chart_df = table(spark, "chartevents", make_heart_rate_records(range(2000)))
    output_store = Store(spark, tmp_path)
    delivery_dir = export_csv_delivery(
        output_store, {"chartevents": chart_df}, "chartevents"
    )
    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("deliveries/chartevents/*/part-*")
    ]
    csv_parts = [gzip.decompress(content) for content in compressed_parts]
    assert all(part.startswith(b"stay_id,charttime,") for part in csv_parts)
    assert sum(map(len, compressed_parts)) < sum(map(len, csv_parts)) / 4
    loaded_df = load_deliveries(output_store, {"chartevents": delivery_dir})[
        "chartevents"
    ]
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(chart_df)


def test_risk_update_upserts_scan_readings_once(spark, tmp_path, monkeypatch, capsys):
    output_store = Store(spark, tmp_path)
    original_upsert = Table.upsert
    history_table = output_store.table("history", ["stay_id", "bin_end"], "bin_end")
    latest_table = output_store.table("latest", ["stay_id"])
    pulse_term = RiskTerm("pulse", 220045, 1.0, 80.0, 5.0)

    def explain_and_upsert(target_table, df, tag):
        df.explain("formatted")
        return original_upsert(target_table, df, tag)

    monkeypatch.setattr(Table, "upsert", explain_and_upsert)
    for batch_id, minute in enumerate([60, 0]):
        chart_df = output_store.table("delivered").replace(
            table(spark, "chartevents", make_heart_rate_records([minute]))
        )
        readings_df = chart_df.withColumn(
            "bin_end", expr("charttime + INTERVAL 15 MINUTES")
        )
        update_risk_history(
            history_table,
            latest_table,
            readings_df,
            f"batch.{batch_id}",
            LinearModel((pulse_term,)),
        )
        assert capsys.readouterr().out.count("/delivered/") == 1
    risks_df = history_table.read().orderBy("bin_end").select("risk", "prev_risk")
    assert risks_df.collect() == [(0.5, None), (0.5, 0.5)]
