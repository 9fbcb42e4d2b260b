"""Test repeated-passage removal against a brute-force reference. All texts are synthetic."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onsetflow.llm.arrays import lengths_to_offsets
from onsetflow.llm.jobs import repeated_passages
from onsetflow.llm.repeats import _anchor_windows, mark_repeats, remove_repeats
from onsetflow.llm.suffix_array import sort_suffixes
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, number of removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = True
        n_spans = int(np.sum(np.diff(repeat_mask, prepend=0) == 1))
        results.append(
            (doc_id, n_spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes())
        )
    return results


@given(st.lists(st.text("ab\0", max_size=70), max_size=4), st.integers(1, 40))
def test_suffixes_are_sorted_and_bucketed_by_prefix(strings, depth):
    strings = [string.encode() for string in strings * 2]
    data = b"".join(strings)
    offsets = lengths_to_offsets([len(string) for string in strings])
    suffixes, buckets = sort_suffixes(np.frombuffer(data, np.uint8), offsets, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(
        s[i : i + depth] for s in strings for i in range(len(s) - depth + 1)
    )
    assert len(set(prefixes)) == len(set(buckets)) == len(set(zip(prefixes, buckets)))


@pytest.mark.parametrize(("length", "max_bucket"), [(200, 512), (200, 2), (21, 3)])
def test_mark_repeats_matches_brute_force(spark, length, max_bucket):
    passage = generate_text(1, 80)
    texts = [
        *(
            f"{generate_text(n, 30)} {passage[: 150 + n]}|{generate_text(-n - 99, 30)}"
            for n in range(45, 65)
        ),
        *(apply_random_edits(generate_text(2, 300), 4, seed) for seed in range(4)),
        *(generate_text(3, 60)[:size] for size in (199, 200)),
        "a" * 200,
        "b" * 201,
        "é😀" * 300,
        # Periodic substrings just below, at and above the length at which a window repeats.
        *(
            f"{generate_text(70 + n, 20)}|{(f'{n}-' * 200)[: 190 + n]}|{generate_text(-n, 20)}"
            for n in range(30)
        ),
        "=" * 70_000 + "!" + "=" * 150 + "?" + "ha " * 400,
        generate_text(4, 30_000, "cc") + passage,
        # A passage split across adjacent documents must not count as an occurrence.
        generate_text(5, 70)[:150],
        generate_text(5, 70)[150:],
        generate_text(5, 70),
    ]
    rows = with_edge_case_rows(texts)
    with settings(spark, MULTI_PARTITION_CONF):
        marked_df = mark_repeats(documents(spark, rows), length, max_bucket)
        actual = collect_sorted_rows(
            marked_df.select("doc_id", F.size("spans"), "kept", "_id")
        )
    assert_rows_equal(
        actual, [(*row, "extra") for row in brute_force_remove_repeats(rows, length)]
    )


@pytest.mark.parametrize("unit", [b"x", b"ha ", b"all work and no play "])
def test_anchor_windows_emits_few_fragments_for_periodic_text(unit):
    text = unit * (1_000_000 // len(unit))
    (fragments,) = _anchor_windows(
        [pa.record_batch({"_id": [1], "_hash": [1], "text": [text]})], 200
    )
    assert len(fragments) < 50
    assert sum(fragments["windows"].to_pylist()) == len(text) - 199


def test_remove_repeats_preserves_valid_utf8_and_unaffected_rows(spark):
    passage = generate_text(1, 80)
    rows = [
        (1, f"one {passage}é end"),
        (2, f"two:{passage}è"),
        (3, passage),
        (4, None),
        (5, "ok"),
    ]
    docs_df = documents(spark, [(*row, -1) for row in rows], "n_chars long")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (1, "one  end", 8),
        (2, "two:", 4),
        (4, None, -1),
        (5, "ok", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_job_matches_brute_force_on_sample(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    rows = collect_sorted_rows(
        pq.read_table(input_dir / "documents.parquet"), "doc_id", "text"
    )
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for size, (doc_id, n_spans, remaining_bytes) in zip(
            sizes, brute_force_remove_repeats(rows, 200)
        )
    ]
    assert_rows_equal(
        collect_sorted_rows(repeated_passages(spark, input_dir)), expected
    )
