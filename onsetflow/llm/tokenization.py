"""Encode whole texts as token IDs using a tokenizer definition from the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from onsetflow.llm import arrays

_SPACE = 0x20
_MAX_CACHED_CHUNKS = 1 << 20
_CHUNKS_PER_CALL = 1024
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])


def _word_boundary_mask(definition: dict) -> np.ndarray:
    """Return a mask of the byte values guaranteed to start a new token when they follow a letter.

    This is only known for the plain ByteLevel pre-tokenizer, at ASCII bytes in no special token.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", ())
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token.get("rstrip") or token.get("single_word") for token in added_tokens
        )
    )
    boundary_mask = is_plain_byte_level & (np.arange(256) < 0x80) & ~_IS_LETTER
    boundary_mask[
        list("".join(token["content"] for token in added_tokens).encode())
    ] = False
    return boundary_mask


def _find_split_points(data: np.ndarray, boundary_mask: np.ndarray) -> np.ndarray:
    """Find boundary bytes after an ASCII letter, and spaces after a known non-whitespace character.

    Known non-whitespace characters are visible ASCII and two-byte characters from U+00C0 onwards.
    """
    positions = np.flatnonzero(boundary_mask[data[2:]]) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_visible = ((prev_byte > _SPACE) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    return positions[_IS_LETTER[prev_byte] | (is_visible & (data[positions] == _SPACE))]


class CachingEncoder:
    """Batch encoder producing the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A few frequent words make up most of a corpus. If the tokenizer encodes words independently,
    texts are split into chunks at word boundaries and only uncached chunks are tokenized.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._enders = _word_boundary_mask(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of UTF-8 ``texts`` and each text's offset into them."""
        data, offsets = arrays.flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[_find_split_points(data, self._enders)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.binary_column(data, chunk_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        slots = self._slots_of(distinct_chunks)[chunks.indices.to_numpy()]
        lengths = np.diff(self._offsets)[slots]
        ids = self._ids[arrays.concat_ranges(self._offsets[slots], lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, offsets)],
        )

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def _slots_of(self, chunks: np.ndarray) -> np.ndarray:
        if (
            len(self._slots) > _MAX_CACHED_CHUNKS
            or len(self._ids) > 8 * _MAX_CACHED_CHUNKS
        ):
            self._forget()
        cache, n_cached = self._slots, len(self._slots)
        slots = np.array(
            [cache.setdefault(chunk, len(cache)) for chunk in chunks], np.int64
        )
        cache_misses = [
            chunk.decode(errors="replace") for chunk in chunks[slots >= n_cached]
        ]
        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch = cache_misses[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        self._ids, self._offsets = np.concatenate(ids), arrays.lengths_to_offsets(
            np.concatenate(lengths)
        )
        return slots
