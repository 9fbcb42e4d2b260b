"""Split batches of texts into words, and hash words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from onsetflow.llm.arrays import (
    binary_column,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Boundary tokens that mark the start and end of each text.
START, END = 1, 2

# The increment and the first multiplier of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, concatenated in order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    offsets: np.ndarray  # index of each text's first word
    bounds: (
        np.ndarray
    )  # start and end byte offsets of each word in the concatenated texts

    def vocabulary_hashes(self) -> np.ndarray:
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split UTF-8 ``texts`` on runs of ``separators``, lowercasing ASCII letters only."""
    data, text_offsets = flatten_binary(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    encoded = binary_column(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        np.stack([starts, ends]).T,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO_64
    return mixed


def extend(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash in ``hashes`` by one token."""
    return mix64(hashes * GOLDEN_RATIO_64 + tokens)


def add_boundary_tokens(
    tokens: np.ndarray, offsets: np.ndarray, n_start_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``n_start_tokens`` leading start tokens and one trailing end token."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + n_start_tokens + 1)
    padded = np.full(padded_offsets[-1], START, tokens.dtype)
    padded[concat_ranges(padded_offsets[:-1] + n_start_tokens, lengths)] = tokens
    padded[padded_offsets[1:] - 1] = END
    return padded, padded_offsets


def positions_after(offsets: np.ndarray, n_skip: int) -> np.ndarray:
    """Return all positions except the first ``n_skip`` of each text."""
    return concat_ranges(offsets[:-1] + n_skip, np.diff(offsets) - n_skip)


def ngram_hashes(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each position, for every n from 1 to ``order``."""
    hashes = [tokens.astype(np.uint64, copy=False)]
    for lag in range(1, order):
        hashes.append(extend(hashes[-1], np.roll(tokens, lag)))
    return hashes
