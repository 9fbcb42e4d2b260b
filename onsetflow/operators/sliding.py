"""Sliding time-window aggregates at arbitrary timestamps (probes), without a probe-event join.

Joining every probe to the events in its window is O(probes * events) per key. These operators
process O(probes + events) rows. Time is split into blocks no longer than the window, so an
event's validity interval always covers a prefix, a suffix or all of a block. One forward and one
backward cumulative aggregate then give the result for every probe in the block (the
van Herk/Gil-Werman algorithm). Nothing is subtracted, so minima work and sums stay exact.

Events are pre-aggregated to one row per key and timestamp, then partitioned by key and block, so
long or densely sampled keys do not cause skew. Probes with repeated timestamps should likewise
be deduplicated, with :func:`onsetflow.operators.joins.compute_per_distinct_key`. Probe timestamps
must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from onsetflow.functions import ColumnOrName, as_column
from onsetflow.functions.measures import Measures, to_agg_columns
from onsetflow.functions.times import DAY, bin_index, interval, shift, window_start
from onsetflow.operators.joins import range_join, lookup_join
from onsetflow.operators.partitions import partitions_for, spread

# Timeline row roles, ordered to break timestamp ties so that both interval bounds are inclusive.
_OPENS, _PROBE, _CLOSES = range(3)

# Events expand to about 30x their on-disk size once they are grouped into buckets and sorted.
_EVENT_BYTES_PER_TASK = 3 << 20


def aggregate_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    *,
    at: ColumnOrName,
    time: ColumnOrName,
    before: timedelta,
    after: timedelta = timedelta(0),
    reduced: bool = False,
) -> DataFrame:
    """Add ``measures`` to each probe, aggregating its key's events in ``[at - before, at + after]``.

    Set ``reduced`` to skip pre-aggregation if events are already unique per key and timestamp.
    """
    group_cols = [*keys, as_column(time).alias("_time")]
    if reduced:
        event_aggs = events.select(
            *group_cols, *(m.value.alias(name) for name, m in measures.items())
        )
    else:
        event_aggs = events.groupBy(*group_cols).agg(*to_agg_columns(measures))
    if not before + after:
        keyed_probes = probes.withColumn("_time", shift(at, after))
        return lookup_join(keyed_probes, event_aggs, [*keys, "_time"]).drop("_time")
    intervals = event_aggs.withColumns(
        {"_start": shift("_time", -after), "_end": shift("_time", before)}
    )
    return _sweep_timeline(
        _build_timeline(probes, intervals, keys, measures, at, before + after),
        keys,
        measures,
    )


def aggregate_covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    *,
    at: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    block: timedelta,
) -> DataFrame:
    """Add ``measures`` to each probe, aggregating its key's intervals with ``start <= at <= end``.

    Every interval must extend at least to the end of the block in which it starts.
    """
    bound_cols = [as_column(start).alias("_start"), as_column(end).alias("_end")]
    interval_aggs = intervals.groupBy(*keys, *bound_cols).agg(*to_agg_columns(measures))
    return _sweep_timeline(
        _build_timeline(probes, interval_aggs, keys, measures, at, block),
        keys,
        measures,
    )


def aggregate_lookback_windows(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    spans: Mapping[int, Measures],
    *,
    by: str,
    at: str,
    time: str,
    value: str,
    unit: timedelta,
) -> DataFrame:
    """Aggregate ``value`` over multiple lookback windows ``[at - span * unit, at]`` in one scan.

    ``probes`` must be unique on ``keys`` and ``at``. Returns one row per probe and event type
    (``by``) found in its longest window, with ``<measure>_<span>`` for each span's measures.

    Events are pre-aggregated into clock-aligned buckets of one ``unit``, and each probe is joined
    to the few buckets in its range. When a window boundary splits a bucket's events, a cumulative
    aggregate over that bucket gives the part inside the window. Probes are therefore never joined
    to individual events, however dense both are.

    The partition count of the event and bucket stages scales with the size of ``events``.
    """
    measures = {
        name: measure
        for span_measures in spans.values()
        for name, measure in span_measures.items()
    }
    bucket_keys = [*keys, by, "_block"]
    edge = col("_edge")
    max_lookback = max(spans) * unit
    num_partitions = partitions_for(events, _EVENT_BYTES_PER_TASK)
    # All downstream branches need the same rows and columns, so Spark reuses this shuffle.
    events = events.select(
        *keys, by, window_start(time, unit).alias("_block"), time, value
    )
    events = events.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in bucket_keys)
    )
    events = (
        events.repartition(num_partitions, *bucket_keys)
        if num_partitions
        else events.repartition(*bucket_keys)
    )
    stats_cols = (
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        count(value).alias("_n"),
    )
    buckets = events.groupBy(*bucket_keys).agg(*stats_cols, *to_agg_columns(measures))
    full_buckets = range_join(
        buckets.drop("_block"),
        probes.withColumns(
            {f"_from_{span}": shift(at, -span * unit) for span in spans}
        ),
        keys,
        time="_first",
        start=shift(at, -max_lookback),
        end=at,
        block=max_lookback,
        partitions=num_partitions,
    ).filter(col("_last") <= col(at))

    # Edge 0 is the shared end of a probe's windows; the other edges are the start of each span.
    boundaries = probes.withColumn("_edge", explode(lit([0, *spans])))
    boundaries = boundaries.withColumn("_at", col(at) - interval(unit) * edge)
    splittable_buckets = buckets.filter("_n > 1 AND _first < _last").select(
        *bucket_keys, "_first", "_last"
    )
    split_points = (
        boundaries.withColumn("_block", window_start("_at", unit))
        .join(splittable_buckets, [*keys, "_block"])
        .filter(
            "IF(_edge = 0, _first <= _at AND _at < _last, _first < _at AND _at <= _last)"
        )
        .select(*bucket_keys, at, "_edge", "_at")
        .withColumn("_role", when(edge > 0, _OPENS).otherwise(_CLOSES))
    )
    event_aggs = (
        events.join(splittable_buckets.hint("shuffle_hash"), bucket_keys)
        .groupBy(*bucket_keys, col(time).alias("_at"), lit(_PROBE).alias("_role"))
        .agg(*to_agg_columns(measures))
    )
    prefix_window, suffix_window = (
        _cumulative_window([*keys, by], sort_order) for sort_order in (asc, desc)
    )
    agg_exprs = {name: measure.aggregate(name) for name, measure in measures.items()}
    partial_aggs = {
        name: when(edge == 0, agg.over(prefix_window)).otherwise(
            agg.over(suffix_window)
        )
        for name, agg in agg_exprs.items()
    }
    timeline = spread(
        event_aggs.unionByName(split_points, allowMissingColumns=True),
        num_partitions,
        bucket_keys,
    )
    partial_buckets = timeline.withColumns(partial_aggs).filter(edge.isNotNull())

    def aggregate_span(name: str, span: int) -> Column:
        in_window = coalesce(edge.isin(0, span), col("_first") >= col(f"_from_{span}"))
        return (
            measures[name].aggregate(when(in_window, col(name))).alias(f"{name}_{span}")
        )

    return (
        full_buckets.unionByName(partial_buckets, allowMissingColumns=True)
        .groupBy(*keys, at, by)
        .agg(
            *(
                aggregate_span(name, span)
                for span, span_measures in spans.items()
                for name in span_measures
            )
        )
    )


def with_latest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    *,
    at: ColumnOrName,
    time: ColumnOrName,
    within: timedelta,
    arrival: ColumnOrName | None = None,
) -> DataFrame:
    """As-of join each probe to the latest non-null value of each column in ``[at - within, at]``.

    Timestamp ties resolve to the greatest value. With ``arrival``, a probe ignores events that
    had not arrived yet and falls back to an older event that had. A null arrival means no delay.
    """
    time = as_column(time)
    available_from = time if arrival is None else greatest(time, arrival)
    timestamped_values = {
        name: when(isnotnull(name), struct("_time", name)) for name in values
    }
    intervals = (
        events.groupBy(*keys, time.alias("_time"), available_from.alias("_start"))
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .withColumns({**timestamped_values, "_end": shift("_time", within)})
        .filter("_start <= _end")
    )
    # If the latest event has expired then so have all earlier ones, so one forward pass is enough.
    timeline = _build_timeline(
        probes, intervals, keys, values, at, max(within, DAY), closing=False
    )
    forward_window = _cumulative_window(keys, asc)
    lookback_start = shift("_at", -within)
    return (
        timeline.withColumns(
            {name: F.max(name).over(forward_window) for name in values}
        )
        .filter(col("_role") == _PROBE)
        .select(
            "_probe.*",
            *(
                when(col(name)["_time"] >= lookback_start, col(name)[name]).alias(name)
                for name in values
            ),
        )
    )


def _build_timeline(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    value_cols: Mapping[str, object],
    at: ColumnOrName,
    block: timedelta,
    closing: bool = True,
) -> DataFrame:
    """Return one row per probe, plus one row per interval for each block it overlaps."""
    segments = intervals.withColumns(
        {"_first": bin_index("_start", block), "_last": bin_index("_end", block)}
    ).withColumn("_block", explode(sequence("_first", "_last")))
    is_closing = expr("_block = _last AND _block > _first") if closing else lit(False)
    segments = segments.select(
        *keys,
        "_block",
        when(is_closing, col("_end")).otherwise(col("_start")).alias("_at"),
        when(is_closing, _CLOSES).otherwise(_OPENS).alias("_role"),
        *value_cols,
    )
    probe_rows = probes.select(
        *keys,
        bin_index(at, block).alias("_block"),
        as_column(at).alias("_at"),
        lit(_PROBE).alias("_role"),
        struct("*").alias("_probe"),
    )
    return segments.unionByName(probe_rows, allowMissingColumns=True)


def _cumulative_window(
    keys: Sequence[str], sort_order: Callable[[str], Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys, "_block").orderBy(
        sort_order("_at"), sort_order("_role")
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sweep_timeline(
    timeline: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    is_opening, is_probe, is_closing = (
        col("_role") == role for role in (_OPENS, _PROBE, _CLOSES)
    )
    forward_window = _cumulative_window(keys, asc)
    backward_window = _cumulative_window(keys, desc)
    forward_pass, backward_pass = {}, {}
    for name, measure in measures.items():
        # Probe rows have no value of their own, so reuse the column for the forward-pass result.
        value = col(name)
        forward_agg = measure.aggregate(when(is_opening, value)).over(forward_window)
        forward_pass[name] = when(is_probe, forward_agg).otherwise(value)
        backward_agg = measure.aggregate(when(is_closing, value)).over(backward_window)
        backward_pass[name] = measure.merge(value, backward_agg)
    aggregated = (
        timeline.withColumns(forward_pass)
        .filter(~is_opening)
        .withColumns(backward_pass)
    )
    return aggregated.filter(is_probe).select("_probe.*", *measures)
