"""Skew-tolerant running aggregates, row numbers and lag/lead lookups within a key.

A window partitioned by a key sends all rows of a hot key to a single task. These operators split
each key's rows into consecutive buckets, such as days. Each bucket is aggregated, a window over
those few aggregates computes each bucket's starting value, and the buckets are then scanned
independently.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from onsetflow.functions import ColumnOrName, as_column
from onsetflow.functions.measures import (
    Measures,
    to_agg_columns,
    max_measure,
    min_measure,
    count_measure,
    total,
)
from onsetflow.functions.times import DAY, bin_index, shift, window_start
from onsetflow.operators.joins import lookup_join
from onsetflow.sources.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Measures,
    bucket_by: ColumnOrName | None = None,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Add each measure, aggregated over the rows of the same key that come earlier in ``order``.

    ``bucket_by`` must be non-decreasing along ``order``, such as the day of a leading time column.
    ``df`` is then evaluated twice. Without it, the data is range-partitioned into equal-sized
    buckets, which suits any distribution but eagerly checkpoints ``df``.

    With ``bucket_by``, pass ``summary_df`` to avoid the second evaluation. It can be any cheaper
    DataFrame that yields the same measures per key and bucket as ``df``.
    """
    if bucket_by is None:
        bucketed_df = with_range_buckets(df, "_slice", [*keys, *order])
    else:
        bucketed_df = df.withColumn("_slice", as_column(bucket_by))
    df = bucketed_df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> dict:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: measure.aggregate(name).over(preceding)
            for name, measure in measures.items()
        }

    # A seed row sorts first in its bucket and holds the aggregate of all earlier buckets.
    seed_input_df = (
        bucketed_df
        if summary_df is None
        else summary_df.withColumn("_slice", as_column(bucket_by))
    )
    seeds_df = (
        seed_input_df.groupBy(*keys, "_slice")
        .agg(*to_agg_columns(measures))
        .withColumns({**aggregate_preceding(keys, ["_slice"]), "_seed": lit(True)})
    )
    seeded_df = df.unionByName(seeds_df, allowMissingColumns=True)
    if bucket_by is None:
        # Range buckets are partition-sized, and hash partitioning would put several in one task.
        seeded_df = seeded_df.repartitionById(
            max(bucketed_df.rdd.getNumPartitions(), 1), "_slice"
        )
    return (
        seeded_df.withColumns(
            aggregate_preceding([*keys, "_slice"], [asc_nulls_last("_seed"), *order])
        )
        .filter(isnull("_seed"))
        .drop("_slice", "_seed")
    )


def with_range_buckets(
    df: DataFrame, output_col: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition ``df`` into buckets of about equal size, numbered along ``order``."""
    # The source partition ID breaks ties, so even heavily duplicated values spread over buckets.
    # Range bounds come from a sample; the checkpoint makes every reader see the same buckets.
    partitioned_df = df.withColumn(output_col, spark_partition_id()).repartitionByRange(
        *order, output_col
    )
    return materialize(partitioned_df.withColumn(output_col, spark_partition_id()))


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Number each key's rows from 1 in ``order``."""
    counted_df = with_preceding_aggregates(
        df, keys, order, {output_col: count_measure()}
    )
    return counted_df.withColumn(output_col, zeroifnull(output_col) + 1)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time: str, bucket_width: timedelta = DAY
) -> DataFrame:
    """Add a ``previous`` struct with the non-key columns of the key's preceding row, or null.

    ``time`` must be non-null and unique within each key.
    """
    # Including the whole row lets both evaluations of ``df`` reuse one shuffle.
    row_struct = struct(time, *df.drop(time, *keys).columns)
    bucket = window_start(time, bucket_width)
    return with_preceding_aggregates(
        df, keys, [time], {"previous": max_measure(row_struct)}, bucket
    )


def with_session_number(
    intervals_df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Sessionize each key's intervals, numbering the sessions from 1.

    A new session begins when an interval starts more than ``max_gap`` after all earlier ones end.
    """
    order, day = [start, end], bin_index(start, DAY)
    max_end_df = with_preceding_aggregates(
        intervals_df, keys, order, {"_reach": max_measure(end)}, day
    )
    is_new_session = (
        when(col(start) <= shift("_reach", max_gap), 0).otherwise(1).cast("long")
    )
    flagged_df = materialize(
        max_end_df.withColumn("_opens", is_new_session).drop("_reach")
    )
    counted_df = with_preceding_aggregates(
        flagged_df, keys, [*order, desc("_opens")], {output_col: total("_opens")}, day
    )
    return counted_df.withColumn(
        output_col, zeroifnull(output_col) + col("_opens")
    ).drop("_opens")


def with_next_event_times(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    after: ColumnOrName,
    time: ColumnOrName,
    kinds: Mapping[str, Column],
) -> DataFrame:
    """Add the time of the key's first event strictly later than ``after`` (a forward as-of join).

    ``kinds`` maps each output column to the condition that its events must meet. The lookahead
    is unbounded; the column is null if there is no such event.
    """
    time = as_column(time)
    df = df.withColumn("_at", as_column(after))
    event_times_df = events.select(
        *keys,
        time.alias("_at"),
        *(when(condition, time).alias(name) for name, condition in kinds.items()),
    )
    measures = {name: min_measure(name) for name in kinds}
    timeline_df = (
        event_times_df.unionByName(df.select(*keys, "_at"), allowMissingColumns=True)
        .groupBy(*keys, "_at")
        .agg(*to_agg_columns(measures))
    )
    next_times_df = with_preceding_aggregates(
        timeline_df, keys, [desc("_at")], measures, -bin_index("_at", DAY)
    )
    return lookup_join(df, next_times_df, [*keys, "_at"], "inner").drop("_at")
