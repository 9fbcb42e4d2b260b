"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from onsetflow.functions import ColumnOrName, as_column
from onsetflow.functions.times import bin_index, bin_start, window_start
from onsetflow.operators.partitions import spread

# Maximum number of rows to collect or broadcast from a settings table or a model.
SMALL_TABLE_ROWS = 10_000

# Caps the Bloom filter at about two million rows of two longs. It stays selective up to about
# 40 million keys.
_SIEVE_SLOT_BITS = 21


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small table, such as a model's terms, raising if it exceeds the row limit."""
    rows = df.take(SMALL_TABLE_ROWS + 1)
    if len(rows) > SMALL_TABLE_ROWS:
        raise ValueError(f"expected at most {SMALL_TABLE_ROWS} {description}")
    return rows


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts the table if it is small, and otherwise splits skewed partitions. Splitting
    requires both sides to come directly from a shuffle, which is not the case for a table just
    aggregated by the same keys. Null-safe keys hash differently, which forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def compute_per_distinct_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct ``keys`` of ``df`` and join the added columns back.

    Each key is processed once. If ``transform`` filters out a key, all of its rows are dropped.
    """
    return lookup_join(df, transform(df.select(*keys).distinct()), keys, "inner")


def join_settings(df: DataFrame, settings: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` to a settings table.

    A small table is broadcast, and its keys are pushed down as a filter on the scan of ``df``.
    A larger one falls back to a regular join.
    """
    key_values = [row[key] for row in settings.select(key).take(SMALL_TABLE_ROWS + 1)]
    if len(key_values) > SMALL_TABLE_ROWS:
        return df.join(settings, key)
    return df.filter(col(key).isin(set(key_values))).join(broadcast(settings), key)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    The keys are aggregated into a Bloom filter, a table of bounded size that is safe to broadcast.
    With ``how="left_anti"``, the result is the exact complement.
    """
    cast_keys = [col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys]
    key_hash = xxhash64(*keys)
    slot = shiftrightunsigned(key_hash, 64 - _SIEVE_SLOT_BITS)
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_df = (
        keys_df.select(*cast_keys)
        .groupBy(slot.alias("_slot"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (slot == col("_slot")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(broadcast(bloom_df), might_contain, how)


def _will_be_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def range_join(
    events: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    time: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    block: timedelta,
    sparse: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join each event to the intervals with the same key for which ``start <= time <= end``.

    Time is bucketed into blocks, which become part of the join key. This spreads a hot key over
    many tasks, and an event is compared only with intervals that overlap its block. Intervals are
    replicated to every block they overlap, so ``block`` should be a sizeable fraction of their
    length.

    Set ``sparse`` if most events fall outside every interval. If the join needs a shuffle, events
    are then prefiltered with a Bloom filter. ``partitions`` sets the number of join tasks.

    The result has one row per matching pair. To aggregate events per interval, use
    :mod:`onsetflow.operators.sliding`, which avoids generating the pairs.
    """
    block_indices = explode(
        sequence(bin_index("_start", block), bin_index("_end", block))
    )
    exploded_df = (
        intervals_df.withColumns({"_start": as_column(start), "_end": as_column(end)})
        .withColumn("_block", block_indices)
        .withColumn("_block", bin_start("_block", block))
    )
    events = events.withColumn("_block", window_start(time, block))
    if sparse and not _will_be_broadcast(exploded_df):
        events = bloom_prefilter(events, exploded_df, [*keys, "_block"])
    events, exploded_df = (
        spread(side, partitions, [*keys, "_block"]) for side in (events, exploded_df)
    )
    return (
        events.join(exploded_df, [*keys, "_block"])
        .filter(as_column(time).between(col("_start"), col("_end")))
        .drop("_block", "_start", "_end")
    )
