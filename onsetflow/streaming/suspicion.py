"""Streaming join of each patient's cultures and antibiotic starts within a time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from onsetflow.functions.times import DAY, HOUR, shift
from onsetflow.operators.joins import range_join, lookup_join
from onsetflow.plans.cohort.suspicion import NEXT, PRIOR, CultureWindow
from onsetflow.sources.store import Table
from onsetflow.streaming.state import first_day


def union_timed_events(
    culture_results: DataFrame, antibiotic_orders: DataFrame
) -> DataFrame:
    """Union cultures and antibiotic starts, dropping events without a timestamp.

    Antibiotic starts have a null ``micro_specimen_id``.
    """
    cultures = culture_results.select(
        "subject_id", "micro_specimen_id", col("charttime").alias("time")
    )
    starts = antibiotic_orders.select("subject_id", col("starttime").alias("time"))
    return cultures.unionByName(starts, allowMissingColumns=True).filter(
        isnotnull("time")
    )


def append_pairs(
    pairs: Table, seen_events: Table, events: DataFrame, tag: str, window: CultureWindow
) -> None:
    """Append each culture-antibiotic pair in the first batch where both events are available."""
    if not seen_events.exists(before=tag):
        new_events = seen_events.append(events.distinct(), tag)
        pairs.append(_join_cultures_to_starts(new_events, new_events, window), tag)
        return
    lookback = max(window.before_hours, window.after_hours) * HOUR
    stored_events = seen_events.read(
        since=first_day(events, "time", margin=lookback),
        matching=events.select("subject_id"),
        before=tag,
    )
    new_events = seen_events.append(
        lookup_join(events.distinct(), stored_events, events.columns, "left_anti"), tag
    )
    new_pairs = _join_cultures_to_starts(
        new_events, stored_events.unionByName(new_events), window
    ).unionByName(_join_cultures_to_starts(stored_events, new_events, window))
    pairs.append(new_pairs, tag)


def _join_cultures_to_starts(
    left_events: DataFrame, right_events: DataFrame, window: CultureWindow
) -> DataFrame:
    """Range join the cultures in ``left_events`` to the antibiotic starts in ``right_events``."""
    is_culture = isnotnull("micro_specimen_id")
    cultures = left_events.filter(is_culture).withColumnRenamed("time", "culture_time")
    starts = right_events.filter(~is_culture).select(
        "subject_id", col("time").alias("antibiotic_time")
    )
    culture_time = col("culture_time")
    antibiotic_time = col("antibiotic_time")
    joined = range_join(
        cultures,
        starts,
        ["subject_id"],
        time=culture_time,
        start=shift(antibiotic_time, -window.before_hours * HOUR),
        end=shift(antibiotic_time, window.after_hours * HOUR),
        block=DAY,
    )
    side = when(culture_time < antibiotic_time, PRIOR).otherwise(NEXT)
    return joined.filter(culture_time != antibiotic_time).withColumn("side", side)
