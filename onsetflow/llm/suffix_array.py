"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from onsetflow.llm.arrays import runs

_QGRAM_LENGTH = 8


def _leading_qgrams(data: np.ndarray, q: int) -> np.ndarray:
    """Encode the first ``q`` bytes of each suffix as an integer that preserves their sort order."""
    padded = np.concatenate([data, np.zeros(_QGRAM_LENGTH, np.uint8)])
    qgrams = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    return qgrams >> np.uint64(8 * (_QGRAM_LENGTH - q))


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of several strings by their first ``depth`` bytes.

    Returns the suffix array for suffixes of at least ``depth`` bytes, and each entry's bucket.
    Two entries share a bucket if and only if their first ``depth`` bytes are equal.

    Suffixes are first bucketed by leading q-gram, and each points to its bucket's first index.
    A bucket with a common prefix of ``prefix_len`` bytes is sorted by the pointers of the suffixes
    starting up to ``prefix_len`` bytes later. The updated pointers are the sort keys for the next
    refinement, so the text is never compared again. Singleton buckets need no further refinement.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)

    def refine_buckets(suffixes: np.ndarray, keys: np.ndarray, prefix_len: int) -> None:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        old_pointers = pointers[suffixes]
        old_bounds = runs(old_pointers)
        new_bounds = runs(keys[order])
        shifts = np.repeat(new_bounds[:-1], np.diff(new_bounds)) - np.repeat(
            old_bounds[:-1], np.diff(old_bounds)
        )
        pointers[suffixes] = old_pointers + shifts

        step = min(prefix_len, depth - prefix_len)
        is_tied = np.repeat(np.diff(new_bounds) > 1, np.diff(new_bounds))
        suffixes = suffixes[is_tied & (suffix_lengths[suffixes] >= prefix_len + step)]
        if step and len(suffixes):
            refine_buckets(
                suffixes,
                pointers[suffixes] << 32 | pointers[suffixes + step],
                prefix_len + step,
            )

    q = min(_QGRAM_LENGTH, depth)
    initial_suffixes = np.flatnonzero(suffix_lengths >= q)
    refine_buckets(initial_suffixes, _leading_qgrams(data, q)[initial_suffixes], q)
    output_suffixes = np.flatnonzero(suffix_lengths >= depth)
    suffix_array = output_suffixes[np.argsort(pointers[output_suffixes])]
    return suffix_array, pointers[suffix_array]
