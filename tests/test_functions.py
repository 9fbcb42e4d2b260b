"""Test column expressions against equivalent Python calculations."""

import statistics
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from onsetflow.functions import times
from onsetflow.functions.measures import to_agg_columns, moments
from onsetflow.functions.text import parse_integer, parse_time, word_bigrams, words
from onsetflow.operators.changes import merge_measures
from tests.support import assert_rows_equal, collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
DST_GAP_TIME = datetime(2024, 3, 10, 2, 37)
TIMES = st.datetimes(datetime(1800, 1, 1), datetime(2250, 1, 1))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(pairs=st.lists(st.tuples(TIMES, TIMES).map(sorted), min_size=20, max_size=40))
@example(pairs=[(datetime(2024, 3, 10, 1), DST_GAP_TIME)])
@example(
    pairs=[
        (EPOCH - 3 * times.MICROSECOND, EPOCH - times.MICROSECOND),
        (EPOCH - times.MICROSECOND, EPOCH),
    ]
)
def test_time_arithmetic_is_exact_in_any_timezone(spark, pairs):
    bin_size = timedelta(minutes=25)
    minute = times.MINUTE
    hour = times.HOUR
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), ["a", "b"]),
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = df.select(
        times.floor_time("b", bin_size),
        times.floor_within_hour("b", bin_size),
        times.elapsed_microseconds("b", "a"),
        times.elapsed_whole("a", "b", minute),
        times.boundaries_crossed("a", "b", minute),
        times.midpoint("a", "b"),
        times.month_label("b"),
    )
    expected = [
        (
            b - (b - EPOCH) % bin_size,
            b - (b - EPOCH) % hour % bin_size,
            (a - b) // times.MICROSECOND,
            (b - a) // minute,
            (b - EPOCH) // minute - (a - EPOCH) // minute,
            a + (b - a) // 2,
            b.strftime("%Y-%m"),
        )
        for a, b in pairs
    ]
    assert_rows_equal(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize(
    "size", [timedelta(0), timedelta(minutes=-5), timedelta(seconds=1.5)]
)
def test_rejects_invalid_bin_sizes(spark, size):
    with pytest.raises(ValueError):
        times.floor_time("t", size)


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(collect_sorted_rows(df.select("text", column_fn("text"))))


def test_parse_integer_accepts_only_plain_integers(spark):
    valid = {" 12 ": 12, "+7": 7, "-0": 0, "0" * 30 + "5": 5, str(2**63 - 1): 2**63 - 1}
    invalid = [
        None,
        "",
        "12.0",
        "1e3",
        "1,000",
        "１２",
        "12\n",
        "\t12",
        "--1",
        str(2**63),
    ]
    assert apply_to_texts(
        spark, parse_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        " 2150-01-10 ": datetime(2150, 1, 10),
        "2150-01-10T01:02:03.25 UTC": datetime(2150, 1, 10, 1, 2, 3, 250_000),
        "2024-03-10 02:37:00": DST_GAP_TIME,
        "0001-01-01": datetime.min,
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid = [
        None,
        "",
        "2150-02-29",
        "2150-1-1",
        "0000-01-01",
        "2150-01-10 UTC",
        "2150-01-10 01:02",
    ]
    invalid += [
        "2150-01-10 24:00:00",
        "2150-01-10 01:02:03Z",
        "2150-01-10 01:02:03.",
        "2150-01-10\n",
    ]
    assert apply_to_texts(
        spark, parse_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_word_bigrams_ignore_non_letters(spark):
    expected = {"": [], "One": [], "Œdème: 2×4mm,\nLEFT": ["œdème mm", "mm left"]}
    assert (
        apply_to_texts(spark, lambda text: word_bigrams(words(text)), expected)
        == expected
    )


def test_merged_variance_is_numerically_stable_with_large_offset(spark):
    values = [1e9 + step / 8 for step in range(9)]
    df = spark.createDataFrame(pa.table({"key": [1] * 9, "value": values}))
    measures = {"moments": moments("value")}
    first_agg_df, second_agg_df = (
        df.filter(condition).groupBy("key").agg(*to_agg_columns(measures))
        for condition in (col("value") < values[2], col("value") >= values[2])
    )
    merged = (
        merge_measures(second_agg_df, first_agg_df, ["key"], measures).first().moments
    )
    assert merged.m2 / (merged.n - 1) == pytest.approx(
        statistics.variance(values), rel=1e-6
    )
