"""A Bloom filter over 64-bit hashes, built with Spark and probed on executors.

The top bits of a hash select a 64-bit slot, and the following bits select four bits in that slot.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned


def build_bloom_filter(df: DataFrame, column: str, slot_bits: int) -> np.ndarray:
    """Build a Bloom filter with ``2 ** slot_bits`` slots from the hashes in ``column``."""
    slot = shiftrightunsigned(column, 64 - slot_bits).cast("int")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(({column} >>> {shift}) & 63))"
        for shift in _bit_shifts(slot_bits)
    )
    slot_masks = (
        df.groupBy(slot.alias("slot"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots.view(np.uint64)


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test ``hashes`` for membership. False positives are possible, but false negatives are not."""
    slot_bits = len(bloom).bit_length() - 1
    slots = bloom[(hashes >> (64 - slot_bits)).view(np.int64)]
    bits = reduce(
        np.bitwise_and,
        (slots >> (hashes >> shift & 63) for shift in _bit_shifts(slot_bits)),
    )
    return (bits & 1).astype(bool)


def _bit_shifts(slot_bits: int) -> list[int]:
    return [64 - slot_bits - 6 * n for n in range(1, 5)]
