"""Utilities for half-open ranges within a text."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def iter_text_outside_spans(
    text: bytes, spans: Iterable[Mapping[str, int]]
) -> Iterator[bytes]:
    """Yield the segments of ``text`` before, between and after the sorted ``spans``."""
    position = 0
    for span in spans:
        yield text[position : span["start"]]
        position = span["end"]
    yield text[position:]
