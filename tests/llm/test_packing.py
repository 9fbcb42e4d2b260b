"""Round-trip tests for sequence packing. All texts are synthetic."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from onsetflow.llm.jobs import packing_layout
from onsetflow.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    default_tokenizer,
    first_fit,
    pack_documents,
    pack_chunks,
)
from onsetflow.llm.tokenization import CachingEncoder
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,!a1é😀漢 \u0085 \x1f",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    path = default_tokenizer().with_name(name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = CachingEncoder(path.read_text())

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                token_ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_token_ids_match()


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_selects_first_bin_with_capacity(lengths):
    bin_loads = [0] * len(lengths)
    for length, bin_index, offset in zip(lengths, *first_fit(lengths, 20)):
        assert bin_index == next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length


def test_sequences_contain_every_token_exactly_once(spark, ids_of):
    boundary_texts = [" a" * size for size in (62, 63, 64, 127)]
    rows = with_edge_case_rows(
        [
            *boundary_texts,
            generate_text(0, 20_000),
            *(generate_text(n, n) for n in range(40)),
        ]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), capacity=64), groups=5, capacity=64
    )
    actual = []
    for sequence in assemble_sequences(packed_df, capacity=64, pad_id=-1).collect():
        n_tokens = sum(sequence.lengths)
        assert sequence.input_ids[n_tokens:] == [-1] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
        chunks = np.split(
            sequence.input_ids[:n_tokens], np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, tuple(ids.tolist()))
            for doc_id, ids in zip(sequence.doc_ids, chunks)
        ]
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids[i : i + 64]))
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 64)
    ]
    assert_rows_equal(actual, expected)


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, [(1, "same")] * 300)), groups=4
    )
    assert {
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    } == {0, 1, 2, 3}


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packing_layout_is_dense_and_contiguous(spark, sample, ids_of):
    rows = collect_sorted_rows(
        pq.read_table(sample / "documents.parquet"), "doc_id", "text"
    )
    tokens_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in rows}
    chunks = packing_layout(spark, sample).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.99 * 1024
    )
