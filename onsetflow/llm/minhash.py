"""Shingle sets, MinHash signatures, and posting list merging within a single task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from onsetflow.llm import arrays
from onsetflow.llm.words import add_boundary_tokens, ngram_hashes, mix64, split_words

_SHINGLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingle sets reach a Jaccard similarity of ``percent``.

    Signatures have ``coordinates`` values. The false negative rate is below ``miss_rate`` for pairs
    exactly at the threshold, and far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-9

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets ``miss_rate``, from the binomial CDF."""
        n = self.coordinates
        p = self.percent / 100
        miss_probability = 0.0
        for collisions in range(n):
            miss_probability += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_rate:
                return max(collisions, 1)
        return n

    @property
    def prefix_length(self) -> int:
        """The number of rarest values to index so that pairs with enough collisions share one."""
        return self.coordinates - self.min_collisions + 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    tokens, offsets = add_boundary_tokens(words.hashes(), words.offsets, width - 1)
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = ngram_hashes(tokens, width)[-1][
        arrays.concat_ranges(offsets[1:] - 1 - counts, counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = arrays.changes(shingles, arrays.offsets_to_row_indices(offsets))
    return shingles[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row per set, holding its minimum under each of ``num_hashes`` hash functions."""
    constants = mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)) >> np.uint64(
        32
    )
    multipliers = constants.astype(np.uint32).reshape(num_hashes, 2) | np.uint32(1)
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    for row_slice in arrays.slices_by_size(
        np.diff(offsets)[non_empty_rows], _SHINGLES_PER_STEP
    ):
        rows = non_empty_rows[row_slice]
        chunk = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]
        low, high = chunk.astype(np.uint32), (chunk >> np.uint64(32)).astype(np.uint32)
        starts = offsets[rows] - offsets[rows[0]]
        minima = [
            np.minimum.reduceat(low * a + high * b, starts) for a, b in multipliers
        ]
        signatures[rows] = np.transpose(minima)
    return signatures


class _ShingleSets:
    """Full shingle sets, used to verify candidate pairs by exact Jaccard similarity."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, percent: int):
        self._codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._percent = percent
        self._in_probe = np.zeros(len(shingles), bool)

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``probe`` meets the threshold."""
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._in_probe[probe_codes] = True
        is_shared = self._in_probe[
            self._codes[arrays.concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._in_probe[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap >= self._percent * (len(probe_codes) + sizes - overlap)
        ]


def merge_groups(
    texts: pa.Array,
    list_ids: np.ndarray,
    list_offsets: np.ndarray,
    group_ids: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge groups of similar texts that share a posting list; return each row's minimum group id.

    ``list_ids`` holds each row's prefix posting lists, and rows with equal ``group_ids`` are
    already connected. A row's candidates are the union of its prefix lists, minus rows already in
    its group. The long lists of its other coordinates are never scanned, because collisions are
    counted directly from the signatures. Candidates with enough collisions are verified against
    the full shingle sets, most collisions first, so one match skips the rest of that group.
    """
    shingles, offsets = shingle_sets(texts, similarity.words)
    signatures = minhash_signatures(shingles, offsets, similarity.coordinates)
    sets = _ShingleSets(shingles, offsets, similarity.percent)
    group_ids = group_ids.copy()
    min_collisions = similarity.min_collisions

    list_order = np.argsort(list_ids, kind="stable")
    posting_rows = arrays.offsets_to_row_indices(list_offsets)[list_order]
    posting_positions = np.argsort(list_order)
    n_preceding = arrays.positions_in_row(arrays.runs(list_ids[list_order]))

    for row in range(len(texts)):
        shares_list = np.zeros(row, bool)
        for pos in posting_positions[
            list_offsets[row] : list_offsets[row + 1]
        ].tolist():
            shares_list[posting_rows[pos - n_preceding[pos] : pos]] = True
        candidates = np.flatnonzero(shares_list & (group_ids[:row] != group_ids[row]))
        if not len(candidates):
            continue
        collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
        ranking = np.argsort(-collisions, kind="stable")
        candidates = candidates[ranking[collisions[ranking] >= min_collisions]]
        batch_size = 1
        while len(candidates):
            for matched_row in sets.similar(row, candidates[:batch_size]).tolist():
                if group_ids[matched_row] != group_ids[row]:
                    min_id, max_id = sorted(group_ids[[row, matched_row]])
                    group_ids[group_ids == max_id] = min_id
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            candidates = candidates[group_ids[candidates] != group_ids[row]]
    return group_ids
