"""Exact substring deduplication using a partitioned suffix array.

A *window* is a ``min_length``-byte substring of a text. It is a duplicate if the same bytes occur
at any other position. The full suffix array is too large for one task, so windows are partitioned
by content:

1. A window's *anchor* is its minimizer: the half-length substring with the smallest hash. Equal
   windows have equal anchors, and adjacent windows that share one are grouped into a *fragment*.
   Text with a short period, such as a line of dashes, is stored as one fragment and a copy count.
2. Fragments whose anchor is unique in the corpus have no duplicates and are never shuffled.
3. Identical fragments are deduplicated and counted. Skewed anchors with too many distinct fragments
   are rekeyed on longer substrings that equal windows must also share, up to the whole window.
4. Each task sorts its fragments' suffixes by bucket-pointer refinement. Windows in singleton
   buckets are unique; all other windows that passed step 2 are duplicates.

Hashes are only used for partitioning. Equality is checked on the bytes, so hash collisions do not
affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from onsetflow.llm import arrays
from onsetflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    join_as_struct,
    with_arrow_column,
    key_columns,
    text_bytes,
    with_text,
)
from onsetflow.llm.spans import SPANS_SCHEMA, merge_spans, iter_text_outside_spans
from onsetflow.llm.suffix_array import sort_suffixes
from onsetflow.llm.words import GOLDEN_RATIO_64, mix64
from onsetflow.llm.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

_WINDOW_SCHEMA = f"{KEY_FIELDS}, start int, windows int"
_ANCHORED_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, anchor long, lead int, copies int"
_FRAGMENT_SCHEMA = (
    f"{KEY_FIELDS}, start int, anchor long, lead int, copies int, bytes binary"
)
_POSITION_COLUMNS = ("start", "anchor", "lead", "copies")

# Hashing and sorting are several times faster when their arrays fit in the CPU cache.
_STRIDE = 1 << 16


def repeated_spans(
    docs: DataFrame, min_length: int = 200, max_bucket_size: int = 512
) -> DataFrame:
    """Return ``KEY`` and ``spans`` (maximal repeated byte ranges) for documents with repeats.

    ``max_bucket_size`` caps the number of distinct fragments per anchor sent to a task. It
    affects performance only, not the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        candidates = _find_candidate_windows(workspace, texts, min_length)
        fragments = texts.join(candidates.hint("merge"), KEY).mapInArrow(
            partial(_extract_fragments, length=min_length), _FRAGMENT_SCHEMA
        )
        unique_windows = (
            _limit_bucket_sizes(workspace, fragments, min_length, max_bucket_size)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_unique_windows, length=min_length), _WINDOW_SCHEMA)
            .groupBy(*KEY)
            .agg(collect_list(struct("start", "windows")).alias("cleared"))
        )
        spans = candidates.join(unique_windows, KEY, "left").mapInArrow(
            partial(_compute_covered_spans, length=min_length),
            f"{KEY_FIELDS}, spans {SPANS_SCHEMA}",
        )
        return workspace.result(spans.filter(F.size("spans") > 0))


def mark_repeats(
    docs: DataFrame, min_length: int = 200, max_bucket_size: int = 512
) -> DataFrame:
    """Add ``spans``, the repeated byte ranges of each text, and ``kept``, the bytes outside them.

    Every occurrence is marked, including the first and any that overlap within a text. Null,
    empty and short texts have no spans. Duplicate rows count as repeats of each other. IDs may be
    null or non-unique. Other columns are preserved unless a new column has the same name.
    """

    def remove_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [b"".join(iter_text_outside_spans(*row)) for row in rows], pa.binary()
        )

    docs, repeats_col = join_as_struct(
        docs, repeated_spans(docs, min_length, max_bucket_size)
    )
    spans = coalesce(repeats_col["spans"], array().cast(SPANS_SCHEMA))
    docs, kept_col = with_arrow_column(
        docs, remove_span_bytes, "binary", text_bytes(), spans
    )
    return docs.withColumns({"spans": spans, "kept": kept_col}).drop(
        repeats_col, kept_col
    )


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove repeated passages from the documents, keeping the same columns.

    Characters partly covered by a span are removed entirely, and documents reduced to whitespace
    are dropped. Documents without repeats, including null and empty ones, are unchanged.
    """

    def remove_spans(text: bytes, spans: list | None) -> str | None:
        return spans and "".join(
            p.decode(errors="ignore") for p in iter_text_outside_spans(text, spans)
        )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    docs, repeats_col = join_as_struct(docs, repeated_spans(docs, min_length))
    affected_text = when(repeats_col.isNotNull(), text_bytes())
    docs, deduped_col = with_arrow_column(
        docs, remove_spans_batch, "string", affected_text, repeats_col["spans"]
    )
    return with_text(
        docs.filter(deduped_col.isNull() | deduped_col.rlike(r"\S")), deduped_col
    ).drop(repeats_col, deduped_col)


def _find_candidate_windows(
    workspace: Workspace, texts: DataFrame, length: int
) -> DataFrame:
    """Return each document's runs of windows whose anchor occurs more than once in the corpus."""
    with Workspace(workspace.spark) as scratch:
        anchored = scratch.table(
            texts.mapInArrow(
                partial(_anchor_windows, length=length), _ANCHORED_WINDOW_SCHEMA
            )
        )
        anchor_counts = anchored.groupBy("anchor").agg(F.sum("copies").alias("count"))
        duplicate_anchors = scratch.table(anchor_counts.filter(col("count") > 1))
        return workspace.table(
            anchored.join(duplicate_anchors, "anchor", "left_semi")
            .groupBy(*KEY)
            .agg(collect_set(struct("windows", *_POSITION_COLUMNS)).alias("suspect"))
        )


def _anchor_length(length: int) -> int:
    return (length + 1) // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchor_windows(batches: Batches, length: int) -> Batches:
    """Emit one row per run of windows sharing an anchor, at byte offset ``lead`` within the run.

    Consecutive identical runs are merged into one row, whose ``windows`` covers all ``copies``.
    """
    anchor_length = _anchor_length(length)
    positions = np.arange(_STRIDE + length, dtype=np.uint64)
    powers = GOLDEN_RATIO_64**positions
    inverse_powers = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)) ** positions
    position_mask = np.uint64(0xFFFFFFFF)

    def find_anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        n_grams = len(data) - anchor_length + 1
        hashes = mix64(
            (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length])
            * inverse_powers[:n_grams]
        )
        sort_keys = hashes & ~position_mask | positions[:n_grams]
        minimizers = _sliding_minimum(sort_keys, length - anchor_length + 1)
        starts = arrays.runs(minimizers)[:-1]
        anchor_starts = (minimizers[starts] & position_mask).astype(np.int64)
        return starts, anchor_starts, hashes[anchor_starts].view(np.int64)

    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_binary(batch["text"])
        if len(data) < length:
            continue
        chunk_results = []
        for chunk_start in range(0, len(data) - length + 1, _STRIDE):
            starts, anchor_starts, hashes = find_anchors(
                data[chunk_start : chunk_start + _STRIDE + length - 1]
            )
            chunk_results.append(
                (starts + chunk_start, anchor_starts + chunk_start, hashes)
            )
        run_starts, anchor_starts, hashes = map(np.concatenate, zip(*chunk_results))

        # The texts were hashed as one concatenated buffer. Split runs at text boundaries and drop
        # windows that extend into the next text.
        starts = np.union1d(run_starts, offsets[offsets < len(data)])
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[text_idx + 1] - length + 1
        )
        starts, ends, text_idx = (
            column[starts < ends] for column in (starts, ends, text_idx)
        )
        run_idx = np.searchsorted(run_starts, starts, "right") - 1
        window_counts = ends - starts
        anchors = hashes[run_idx]
        anchor_offsets = anchor_starts[run_idx] - starts
        candidate_offsets = arrays.runs(
            text_idx, window_counts, anchors, anchor_offsets
        )
        verified_offsets = _verify_adjacent_duplicates(
            data, starts, candidate_offsets, length
        )
        first_idx, copies = verified_offsets[:-1], np.diff(verified_offsets)
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_idx[first_idx]) for name in KEY},
                "start": (starts - offsets[text_idx])[first_idx].astype(np.int32),
                "windows": (window_counts[first_idx] * copies).astype(np.int32),
                "anchor": anchors[first_idx],
                "lead": anchor_offsets[first_idx].astype(np.int32),
                "copies": copies.astype(np.int32),
            }
        )


def _verify_adjacent_duplicates(
    data: np.ndarray, starts: np.ndarray, candidate_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Split groups of equal-length fragments where their bytes differ; return the new offsets."""
    is_boundary = np.ones(len(starts) + 1, bool)
    for group in np.flatnonzero(np.diff(candidate_offsets) > 1).tolist():
        first, last = candidate_offsets[group : group + 2]
        period = starts[first + 1] - starts[first]
        size = period + length - 1
        group_bytes = data[starts[first] : starts[last - 1] + size]
        mismatches = arrays.lengths_to_offsets(
            group_bytes[period:] != group_bytes[:-period]
        )
        positions = starts[first : last - 1] - starts[first]
        is_boundary[first + 1 : last] = (
            mismatches[positions + size] > mismatches[positions]
        )
    return np.flatnonzero(is_boundary)


def _extract_fragments(batches: Batches, length: int) -> Batches:
    for batch in batches:
        data, offsets = arrays.flatten_binary(batch["text"])
        candidates = batch["suspect"].flatten()
        text_idx = arrays.offsets_to_row_indices(arrays.list_offsets(batch["suspect"]))
        starts = offsets[text_idx] + candidates.field("start").to_numpy()
        window_counts, copies = (
            candidates.field(name).to_numpy() for name in ("windows", "copies")
        )
        sizes = window_counts // copies + length - 1
        for rows in arrays.slices_by_size(sizes, arrays.MAX_BATCH_BYTES):
            content = data[arrays.concat_ranges(starts[rows], sizes[rows])]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx[rows]) for name in KEY},
                    **{
                        name: candidates.field(name)[rows] for name in _POSITION_COLUMNS
                    },
                    "bytes": arrays.binary_column(
                        content, arrays.lengths_to_offsets(sizes[rows])
                    ),
                }
            )


def _limit_bucket_sizes(
    workspace: Workspace, fragments: DataFrame, length: int, limit: int
) -> DataFrame:
    """Deduplicate fragments and split skewed anchors that have more than ``limit`` of them."""
    width = length - _anchor_length(length) + 1
    completed = []
    while True:
        # Only single-copy fragments can have unique windows, and for those min() gives the exact location.
        deduped = workspace.table(
            fragments.groupBy("anchor", "lead", "bytes").agg(
                F.sum("copies").alias("copies"),
                *(F.min(c).alias(c) for c in [*KEY, "start"]),
            )
        )
        if width == 1:
            return reduce(DataFrame.unionByName, [*completed, deduped])
        skewed_anchors = workspace.table(
            deduped.groupBy("anchor").count().filter(col("count") > limit)
        )
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, [*completed, deduped])
        completed.append(deduped.join(skewed_anchors, "anchor", "left_anti"))
        width = max(1, width // 10)
        fragments = _split_fragments(
            deduped.join(skewed_anchors, "anchor", "left_semi"), length, width
        )


def _split_fragments(fragments: DataFrame, length: int, width: int) -> DataFrame:
    """Split fragments into bands of ``width`` windows, keyed by the substring those windows share.

    Bands are numbered backwards from the anchor, so equal windows fall into the same band.
    """
    anchor_offset, band = col("lead"), col("band")
    last_window = F.length("bytes") - length
    bands = sequence(
        ((anchor_offset - last_window) / width).cast("int"),
        (anchor_offset / width).cast("int"),
    )
    band_end = anchor_offset - band * width
    first = greatest(band_end - width + 1, lit(0))
    last = least(band_end, last_window)
    common_substring = substring("bytes", band_end + 1, length - width + 1)
    return fragments.withColumn("band", explode(bands)).select(
        *KEY,
        "copies",
        (col("start") + first).alias("start"),
        xxhash64("band", common_substring).alias("anchor"),
        (anchor_offset - first).alias("lead"),
        substring("bytes", first + 1, last - first + length).alias("bytes"),
    )


def _unique_windows(batches: Batches, length: int) -> Batches:
    """Yield runs of unique windows, identified by singleton buckets in the suffix array."""
    for batch in arrays.rebatch_by_key(
        arrays.split_batches(batches, "bytes", _STRIDE), "anchor"
    ):
        # Skip anchors whose fragments are all duplicated, as they cannot have unique windows.
        group_offsets = arrays.runs(batch["anchor"].to_numpy())
        min_copies = np.minimum.reduceat(batch["copies"].to_numpy(), group_offsets[:-1])
        batch = batch.filter(np.repeat(min_copies == 1, np.diff(group_offsets)))
        data, offsets = arrays.flatten_binary(batch["bytes"])
        suffix_array, buckets = sort_suffixes(data, offsets, length)
        bucket_offsets = arrays.runs(buckets)
        unique_starts = np.sort(
            suffix_array[bucket_offsets[:-1][np.diff(bucket_offsets) == 1]]
        )
        fragment_idx = np.searchsorted(offsets, unique_starts, "right") - 1
        is_single_copy = batch["copies"].to_numpy()[fragment_idx] == 1
        unique_starts, fragment_idx = (
            unique_starts[is_single_copy],
            fragment_idx[is_single_copy],
        )

        run_offsets = arrays.runs(
            fragment_idx, unique_starts - np.arange(len(unique_starts))
        )
        run_starts, fragment_idx = (
            unique_starts[run_offsets[:-1]],
            fragment_idx[run_offsets[:-1]],
        )
        starts = (
            batch["start"].to_numpy()[fragment_idx] + run_starts - offsets[fragment_idx]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(fragment_idx) for name in KEY},
                "start": starts.astype(np.int32),
                "windows": np.diff(run_offsets).astype(np.int32),
            }
        )


def _compute_covered_spans(batches: Batches, length: int) -> Batches:
    """Yield the byte ranges covered by candidate windows, after excluding the unique windows."""

    def get_run_bounds(run_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Pack the row index into the upper 32 bits so ranges from different documents never overlap.
        row_idx = arrays.offsets_to_row_indices(arrays.list_offsets(run_lists))
        runs = run_lists.flatten()
        starts = row_idx << 32 | runs.field("start").to_numpy()
        return starts, starts + runs.field("windows").to_numpy()

    for batch in batches:
        candidate_starts, candidate_ends = get_run_bounds(batch["suspect"])
        unique_starts, unique_ends = get_run_bounds(batch["cleared"])
        starts = np.sort(np.concatenate([candidate_starts, unique_ends]))
        ends = np.sort(np.concatenate([candidate_ends, unique_starts]))
        starts, ends = merge_spans(
            starts[starts < ends], ends[starts < ends] + length - 1
        )
        spans = arrays.struct_column(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF)
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        yield batch.select(KEY).append_column(
            "spans", arrays.list_column(spans, offsets)
        )
