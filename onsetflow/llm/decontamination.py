"""Detect and remove benchmark contamination by scanning documents with a suffix automaton.

Texts are compared word by word: ASCII letters are lowercased, and non-alphanumeric ASCII characters
act as separators. At each word, the automaton tracks the longest match with any benchmark item. A
match qualifies once it is long enough or covers enough of its item.

The automaton is broadcast to avoid shuffling the corpus. A benchmark too large for one automaton is
split into size-bounded shards. A Bloom filter of all match windows then selects candidate
documents, and only those are scanned against every shard. The corpus is therefore read twice,
regardless of the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from onsetflow.functions.measures import total
from onsetflow.llm import arrays
from onsetflow.llm.bloom import build_bloom_filter, may_contain
from onsetflow.llm.documents import (
    KEY,
    join_as_struct,
    with_arrow_column,
    key_columns,
    text_bytes,
    flatten_struct,
    with_text,
)
from onsetflow.llm.spans import SPANS_SCHEMA, merge_spans, iter_text_outside_spans
from onsetflow.llm.suffix_automaton import SuffixAutomaton
from onsetflow.llm.words import ASCII_NON_ALPHANUMERIC, Words, ngram_hashes, split_words
from onsetflow.llm.workspace import Workspace
from onsetflow.operators.ordered import with_preceding_aggregates
from onsetflow.sources.scratch import materialize

_MATCHES_SCHEMA = (
    f"struct<longest_match: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
)
_REPORT_SCHEMA = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,"
    f" spans: {SPANS_SCHEMA}, cleaned: string>"
)

# The Bloom filter uses about one slot per benchmark byte, capped at 64 MB.
_MAX_FILTER_SLOT_BITS = 23


@dataclass(frozen=True)
class MatchRule:
    """Match threshold: ``min_words`` words, or the fraction ``item_coverage`` of the item."""

    min_words: int = 10
    item_coverage: float = 1.0

    def window(self, item_words: int) -> int:
        return max(1, min(self.min_words, math.ceil(self.item_coverage * item_words)))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    - ``n_words``: the total word count
    - ``n_hit``: the number of words inside a qualifying match
    - ``longest_match``: the length in words of the longest qualifying match, or 0
    - ``item_ids``: the distinct ids of the matched items, as sorted strings
    - ``spans``: the byte ranges of consecutive matched words
    - ``cleaned``: the text with those ranges removed; null if there are none

    Null and empty texts have no words and match nothing. Items with a null id can match but are not
    listed. Duplicate items count once, and duplicate documents get identical results. Other columns
    pass through unless a new column has the same name. Each automaton indexes up to ``shard_bytes``
    of items, plus at most one more item.
    """
    return flatten_struct(
        *_compute_contamination_report(docs, benchmark, rule, shard_bytes)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_coverage: float = 0.5,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove benchmark passages from the documents, preserving the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Documents with
    no matches, including null and empty ones, are unchanged. Matching uses the original text.
    """
    docs, report = _compute_contamination_report(docs, benchmark, rule, shard_bytes)
    within_threshold = report["n_hit"] <= max_coverage * report["n_words"]
    return with_text(docs.where(within_threshold), report["cleaned"]).drop(report)


def _compute_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, shard_bytes: int
) -> tuple[DataFrame, Column]:
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    item_size = F.length("text") + zeroifnull(F.length("item_id")) + 1
    items = items.withColumn("size", item_size.cast("long"))
    n_bytes = items.agg(F.sum("size")).first()[0] or 0
    no_matches = lit(None).cast(f"array<{_MATCHES_SCHEMA}>")
    if n_bytes <= shard_bytes:
        return _scan(docs, items, rule, no_matches)

    *prior_shards, last_shard = _split_benchmark(items, shard_bytes)
    if not prior_shards:
        return _scan(docs, last_shard, rule, no_matches)
    with Workspace(docs.sparkSession) as workspace:
        slot_bits = min(n_bytes.bit_length(), _MAX_FILTER_SLOT_BITS)
        candidates = workspace.table(
            filter_candidate_docs(
                docs.select("doc_id", "text"), benchmark, rule, slot_bits
            )
        )

        def scan_shard(shard: DataFrame) -> DataFrame:
            scanned, report = _scan(candidates, shard, rule, no_matches)
            matches = report.dropFields("n_words", "n_hit", "cleaned").alias("matches")
            return workspace.table(
                scanned.where(report["n_hit"] > 0).select(*key_columns(), matches)
            )

        prior_matches = reduce(DataFrame.unionByName, map(scan_shard, prior_shards))
        prior_matches = workspace.result(
            prior_matches.groupBy(*KEY).agg(collect_set("matches").alias("matches"))
        )
    docs, prior_result = join_as_struct(docs, prior_matches)
    docs, report = _scan(docs, last_shard, rule, prior_result["matches"])
    return docs.drop(prior_result), report


def filter_candidate_docs(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, slot_bits: int
) -> DataFrame:
    """Use a Bloom filter to select the documents that may contain a benchmark window.

    There are no false negatives, and few false positives if the filter is large enough.
    """
    windows = benchmark.select(text_bytes().alias("text")).mapInArrow(
        partial(_window_hashes, rule=rule), "length long, hash long"
    )
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    bloom = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(windows, "hash", slot_bits)
    )

    def probe(texts: pa.Array) -> pa.Array:
        candidate_mask = np.zeros(len(texts), bool)
        for row_slice in arrays.slice_texts_by_size(texts):
            words = split_words(texts[row_slice], ASCII_NON_ALPHANUMERIC)
            doc_indices = row_slice.start + arrays.offsets_to_row_indices(words.offsets)
            positions = arrays.positions_in_row(words.offsets)
            ngrams = ngram_hashes(words.hashes(), max(lengths, default=1))
            for length in lengths:
                is_hit = may_contain(bloom.value, ngrams[length - 1]) & (
                    positions >= length - 1
                )
                candidate_mask[doc_indices[is_hit]] = True
        return pa.array(candidate_mask)

    docs, is_candidate = with_arrow_column(docs, probe, "boolean", text_bytes())
    return docs.where(is_candidate).drop(is_candidate)


def _window_hashes(
    batches: Iterator[pa.RecordBatch], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        n_words, positions = np.diff(words.offsets), arrays.positions_in_row(
            words.offsets
        )
        window_sizes = np.repeat([rule.window(n) for n in n_words.tolist()], n_words)
        for length, ngrams in enumerate(
            ngram_hashes(words.hashes(), window_sizes.max(initial=1)), 1
        ):
            hashes = ngrams[(window_sizes == length) & (positions >= length - 1)].view(
                np.int64
            )
            yield pa.record_batch(
                {"length": np.full(len(hashes), length), "hash": hashes}
            )


def _split_benchmark(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    with_offsets = with_preceding_aggregates(
        items, [], [xxhash64("item_id", "text")], {"before": total("size")}
    )
    items = materialize(
        with_offsets.withColumn("part", floor(zeroifnull("before") / shard_bytes))
    )
    shard_ids = [row.part for row in items.select("part").distinct().collect()]
    return [items.where(col("part") == shard_id) for shard_id in sorted(shard_ids)]


def _scan(
    docs: DataFrame, items: DataFrame, rule: MatchRule, prior_matches_col: Column
) -> tuple[DataFrame, Column]:
    """Add a report column of the matches against ``items``, merged with ``prior_matches_col``."""
    table = items.select("item_id", "text").toArrow()
    words = split_words(table["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    tokens = np.split(words.codes, words.offsets[1:-1])
    sequences = [
        (item_id, item_tokens.tolist(), rule.window(len(item_tokens)))
        for item_id, item_tokens in zip(table["item_id"].to_pylist(), tokens)
        if len(item_tokens)
    ]
    min_window = min((window for *_, window in sequences), default=1)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (words.vocabulary, tuple(SuffixAutomaton.build(sequences)))
    )
    report_type = to_arrow_type(DataType.fromDDL(_REPORT_SCHEMA))

    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        vocabulary, states = broadcast_index.value
        reports = []
        for row_slice in arrays.slice_texts_by_size(texts):
            reports += _scan_texts(
                texts[row_slice],
                prior_matches[row_slice],
                vocabulary,
                SuffixAutomaton(*states),
                min_window,
            )
        return pa.array(reports, report_type)

    return with_arrow_column(
        docs, scan, _REPORT_SCHEMA, text_bytes(), prior_matches_col
    )


def _iter_matches(
    words: Words, vocabulary: pa.Array, automaton: SuffixAutomaton, min_window: int
) -> Iterator[tuple[int, int, int, int, set]]:
    """Yield (document index, start word, end word, longest match, item ids) per matched window."""
    tokens = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    doc_indices = arrays.offsets_to_row_indices(words.offsets)
    # Out-of-vocabulary words reset the automaton, so short runs between them cannot match.
    run_offsets = arrays.runs(tokens >= 0, doc_indices)
    candidate_runs = np.flatnonzero(
        (np.diff(run_offsets) >= min_window) & (tokens[run_offsets[:-1]] >= 0)
    )
    for run_start, run_end in zip(
        run_offsets[candidate_runs].tolist(), run_offsets[candidate_runs + 1].tolist()
    ):
        matches = automaton.longest_matches(tokens[run_start:run_end].tolist())
        for end, (state, length) in enumerate(matches, run_start + 1):
            if length >= min_window:
                for window, item_ids in automaton.windows_ending(state, length):
                    yield doc_indices[run_start], end - window, end, length, item_ids


def _scan_texts(
    texts: pa.Array,
    prior_matches: pa.Array,
    vocabulary: pa.Array,
    automaton: SuffixAutomaton,
    min_window: int,
) -> Iterator[dict]:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    word_starts, word_ends = words.bounds.T
    doc_offsets = arrays.flatten_binary(texts)[1]
    hits = [[] for _ in range(len(texts))]
    item_ids = [set() for _ in range(len(texts))]
    for doc_index, start, end, length, matched_ids in _iter_matches(
        words, vocabulary, automaton, min_window
    ):
        hits[doc_index].append((start, end, length))
        item_ids[doc_index] |= matched_ids

    for doc_index, matches in enumerate(prior_matches.to_pylist()):
        doc_offset = doc_offsets[doc_index]
        for match in matches or ():
            item_ids[doc_index].update(match["item_ids"])
            for span in match["spans"]:
                start, end = word_starts.searchsorted(
                    doc_offset + [span["start"], span["end"]]
                )
                hits[doc_index].append((start, end, match["longest_match"]))

        n_words = words.offsets[doc_index + 1] - words.offsets[doc_index]
        report = {
            "n_words": n_words,
            "n_hit": 0,
            "longest_match": 0,
            "item_ids": [],
            "spans": [],
        }
        if hits[doc_index]:
            starts, ends, lengths = np.array(hits[doc_index]).T
            starts, ends = merge_spans(starts, ends)
            byte_ranges = zip(
                word_starts[starts] - doc_offset, word_ends[ends - 1] - doc_offset
            )
            spans = [{"start": start, "end": end} for start, end in byte_ranges]
            cleaned_bytes = b"".join(
                iter_text_outside_spans(texts[doc_index].as_py(), spans)
            )
            report.update(
                n_hit=(ends - starts).sum(),
                longest_match=lengths.max(),
                item_ids=sorted(item_ids[doc_index] - {None}),
                spans=spans,
                cleaned=cleaned_bytes.decode(errors="replace"),
            )
        yield report
