"""Test the generic operators against brute-force results on data with key skew, ties and nulls."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from onsetflow.functions.measures import max_measure, min_measure, count_measure, total
from onsetflow.functions.times import DAY, HOUR, MICROSECOND, bin_index, shift
from onsetflow.operators import joins
from onsetflow.operators.ordered import (
    with_range_buckets,
    with_next_event_times,
    with_preceding_aggregates,
    with_row_number,
    with_session_number,
)
from onsetflow.operators.quantiles import aggregate_with_median
from onsetflow.operators.sliding import aggregate_window, with_latest
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_rows_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


def generate_random_rows(seed, n_rows):
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice([1, 1, 1, 2, 3, None]),
            at("10")
            + rng.randrange(120) * HOUR
            + rng.choice([0, 0, 1, -1]) * MICROSECOND,
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in range(n_rows)
    ]


EVENTS = generate_random_rows(1, 400)
PROBES = [row[:3] for row in generate_random_rows(2, 150)]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture
def events(spark):
    return make_dataframe(
        spark, EVENTS, "event long, key long, time timestamp_ntz, value long"
    )


@pytest.fixture
def probes(spark):
    return make_dataframe(spark, PROBES, "probe long, key long, t timestamp_ntz")


@pytest.mark.parametrize(
    ("before", "after"), [(12, 0), (1, 0), (0, 5), (48, 24), (0, 0)]
)
def test_window_aggregates(events, probes, before, after):
    measures = {
        "n": count_measure(),
        "sum": total("value"),
        "low": min_measure("value"),
    }
    bounds = {"before": before * HOUR, "after": after * HOUR}
    result_df = aggregate_window(
        probes, events, ["key"], measures, at="t", time="time", **bounds
    )
    expected = []
    for probe_id, key, t in PROBES:
        start, end = t - before * HOUR, t + after * HOUR
        in_window = [
            value for _, k, time, value in EVENTS if k == key and start <= time <= end
        ]
        values = [value for value in in_window if value is not None]
        value_sum = sum(values) if values else None
        expected.append(
            (
                probe_id,
                key,
                t,
                len(in_window) or None,
                value_sum,
                min(values, default=None),
            )
        )
    assert_rows_equal(collect_sorted_rows(result_df), expected)


def test_window_sum_keeps_precision_after_large_earlier_value(spark):
    rows = [
        (1, at("10 01:00"), 1e300),
        (1, at("10 03:00"), 0.5),
        (1, at("10 13:00"), 0.25),
    ]
    events_df = make_dataframe(
        spark, rows, "key long, time timestamp_ntz, value double"
    )
    probes_df = make_dataframe(
        spark, [(1, at("10 14:00"))], "key long, t timestamp_ntz"
    )
    measures = {"sum": total("value")}
    result_df = aggregate_window(
        probes_df, events_df, ["key"], measures, at="t", time="time", before=12 * HOUR
    )
    assert result_df.first()["sum"] == 0.75


def test_window_aggregation_avoids_pairwise_join(spark):
    # A pairwise join would produce 2 * 10^10 rows.
    events_df = spark.range(300_000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2150-01-01' + id * INTERVAL 1 SECOND AS t"
    )
    measures = {"n": count_measure()}
    result_df = aggregate_window(
        events_df, events_df, ["key"], measures, at="t", time="t", before=DAY
    )
    assert result_df.agg(F.sum("n")).first()[0] == sum(
        min(s, 86_400) + 1 for s in range(300_000)
    )


@pytest.mark.parametrize("delayed", [False, True])
def test_latest_values(events, probes, delayed):
    arrival = expr("time + (event % 9 - 2) * INTERVAL 1 HOUR") if delayed else None
    result_df = with_latest(
        probes,
        events,
        ["key"],
        {"latest": col("value")},
        at="t",
        time="time",
        within=5 * HOUR,
        arrival=arrival,
    )
    expected = []
    for probe_id, key, t in PROBES:
        candidates = [
            (time, value)
            for event_id, k, time, value in EVENTS
            if k == key and value is not None and t - 5 * HOUR <= time <= t
            if not delayed or time + (event_id % 9 - 2) * HOUR <= t
        ]
        expected.append((probe_id, max(candidates)[1] if candidates else None))
    assert_rows_equal(collect_sorted_rows(result_df, "probe", "latest"), expected)


def test_next_event_times_are_found_across_empty_days(events, probes):
    conditions = {"next": col("value") == 8}
    result_df = with_next_event_times(
        probes, events, ["key"], after="t", time="time", kinds=conditions
    )
    expected = [
        (
            probe_id,
            min(
                (e[2] for e in EVENTS if e[1] == key and e[3] == 8 and e[2] > t),
                default=None,
            ),
        )
        for probe_id, key, t in PROBES
    ]
    assert_rows_equal(collect_sorted_rows(result_df, "probe", "next"), expected)


@pytest.mark.parametrize("by_day", [False, True])
def test_preceding_aggregates(events, by_day):
    measures = {"sum": total("value"), "previous": max_measure("time")}
    bucket_col = bin_index("time", DAY) if by_day else None
    result_df = with_preceding_aggregates(
        events, ["key"], ["time", "event"], measures, bucket_col
    )
    expected = []
    for event_id, key, time, _ in EVENTS:
        preceding = [
            e for e in EVENTS if e[1] == key and (e[2], e[0]) < (time, event_id)
        ]
        values = [e[3] for e in preceding if e[3] is not None]
        previous_time = max((e[2] for e in preceding), default=None)
        expected.append((event_id, sum(values) if values else None, previous_time))
    assert_rows_equal(
        collect_sorted_rows(result_df, "event", "sum", "previous"), expected
    )


def test_duplicate_rows_are_spread_across_buckets_and_numbered(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id * 0 AS key", "id * 0 AS value"
    )
    bucket_sizes_df = (
        with_range_buckets(duplicates_df, "slice", ["key", "value"])
        .groupBy("slice")
        .count()
    )
    assert max(count for _, count in collect_sorted_rows(bucket_sizes_df)) <= 2000
    row_numbers = collect_sorted_rows(
        with_row_number(duplicates_df, "number", ["key"], ["value"]), "number"
    )
    assert sorted(number for (number,) in row_numbers) == list(range(1, 8001))


def test_long_interval_extends_session_across_days(spark):
    spans = [
        (0, 100),
        (30, 31),
        (30, 31),
        (75, 76),
        (102, 103),
        (105.5, 106),
        (300, 300),
    ]
    rows = [(1, at("10") + start * HOUR, at("10") + end * HOUR) for start, end in spans]
    intervals_df = make_dataframe(
        spark, rows, "key long, start timestamp_ntz, stop timestamp_ntz"
    )
    sessions_df = with_session_number(
        intervals_df, "run", ["key"], start="start", end="stop", max_gap=2 * HOUR
    )
    assert [
        session
        for _, session in sorted(collect_sorted_rows(sessions_df, "start", "run"))
    ] == [1, 1, 1, 1, 1, 2, 3]


@pytest.mark.parametrize("block", [timedelta(minutes=90), 3 * DAY])
def test_range_join_returns_each_match_once(events, probes, block):
    bounds = {"start": shift("t", -4 * HOUR), "end": "t"}
    joined_df = joins.range_join(
        events, probes, ["key"], time="time", block=block, **bounds
    )
    expected = [
        (event_id, probe_id)
        for event_id, key, time, _ in EVENTS
        for probe_id, probe_key, t in PROBES
        if key is not None and key == probe_key and t - 4 * HOUR <= time <= t
    ]
    assert_rows_equal(collect_sorted_rows(joined_df, "event", "probe"), expected)


def test_settings_over_size_limit_are_joined_without_broadcast_hint(
    spark, events, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 2)
    for n_keys, expect_broadcast in ((2, True), (3, False)):
        joined_df = joins.join_settings(events, spark.range(n_keys).toDF("key"), "key")
        assert (
            "broadcast" in str(joined_df._jdf.queryExecution().analyzed())
        ) == expect_broadcast
        assert joined_df.count() == sum(key in range(n_keys) for _, key, _, _ in EVENTS)
    with pytest.raises(ValueError, match="at most 2 terms"):
        joins.collect_small(spark.range(3), "terms")


def test_medians_are_exact_for_small_and_large_groups(spark):
    group_sizes = [1, 2, 3, 4, 400_000, 400_001]
    df = spark.range(max(group_sizes)).select(
        explode(lit(group_sizes)).alias("size"), "id", F.pow("id", 2).alias("value")
    )
    medians_df = aggregate_with_median(
        df.filter("id < size"), ["size"], "value", "median"
    )
    expected = {
        size: statistics.median(n * n for n in range(size)) for size in group_sizes
    }
    assert dict(collect_sorted_rows(medians_df)) == expected
