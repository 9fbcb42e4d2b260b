"""Suspected infection: an antibiotic order with a culture shortly before or after it."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from onsetflow.codes import NO_GROWTH_ORGANISM
from onsetflow.functions.measures import min_measure, count_measure
from onsetflow.functions.numeric import flag
from onsetflow.functions.times import DAY, HOUR, MICROSECOND, shift
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ordered import with_row_number
from onsetflow.operators.series import measures_per_source
from onsetflow.operators.sliding import aggregate_covering_intervals

ORDER_COLUMNS = (
    "subject_id",
    "stay_id",
    "hadm_id",
    "ab_id",
    "antibiotic",
    "route",
    "antibiotic_time",
)
PRIOR, NEXT = "prior", "next"


@dataclass(frozen=True)
class CultureWindow:
    """Time window for matching cultures, in hours before and after an antibiotic start."""

    before_hours: int = 72
    after_hours: int = 24

    def __post_init__(self) -> None:
        if self.before_hours <= 0 or self.after_hours <= 0:
            raise ValueError(f"both limits must be positive: {self}")


def aggregate_specimens(culture_results: DataFrame) -> DataFrame:
    """Return one row per specimen, with ``positive_culture`` set to 1 if any result shows growth.

    Conflicting values within a specimen are resolved by taking each column's maximum independently.
    """
    has_growth = (col("org_name") != "") & (col("org_itemid") != NO_GROWTH_ORGANISM)
    return culture_results.groupBy("micro_specimen_id").agg(
        F.max("subject_id").alias("subject_id"),
        F.max("hadm_id").alias("hadm_id"),
        F.max("chartdate").cast("date").alias("chartdate"),
        F.max("charttime").alias("charttime"),
        F.max("spec_type_desc").alias("spec_type_desc"),
        F.max(flag(has_growth)).alias("positive_culture"),
    )


def assign_order_ids(orders: DataFrame) -> DataFrame:
    """Assign each order an ``ab_id``, its row number within the patient's orders."""
    sort_columns = [
        "starttime",
        "stoptime",
        "antibiotic",
        "hadm_id",
        "stay_id",
        "route",
    ]
    numbered_orders = with_row_number(orders, "ab_id", ["subject_id"], sort_columns)
    return numbered_orders.withColumnRenamed("starttime", "antibiotic_time").select(
        *ORDER_COLUMNS
    )


def get_distinct_order_starts(orders: DataFrame, *columns: str) -> DataFrame:
    """Return distinct non-null combinations of patient, ``columns`` and ``antibiotic_time``."""
    starts = orders.select(
        "subject_id", *columns, col("starttime").alias("antibiotic_time")
    )
    return starts.dropna().distinct()


def match_cultures(
    starts: DataFrame, specimens: DataFrame, window: CultureWindow = CultureWindow()
) -> DataFrame:
    """Count the patient's prior and next cultures per antibiotic start and select one of each.

    Adds ``prior_count``, ``next_count`` and the structs ``prior_culture`` and ``next_culture``,
    all null when unmatched. Selects the earliest culture, not the nearest; within a day,
    timestamped cultures take precedence over date-only ones. Matches span all admissions.
    """
    culture = struct(
        "chartdate",
        isnull("charttime").alias("untimed"),
        coalesce("charttime", _chartdate_midnight()).alias("time"),
        "micro_specimen_id",
        col("spec_type_desc").alias("specimen"),
        "positive_culture",
    )
    return aggregate_covering_intervals(
        starts,
        specimens.select("*", inline(_matching_start_ranges(window))),
        ["subject_id"],
        measures_per_source(
            {"count": count_measure(), "culture": min_measure(culture)},
            "side",
            (PRIOR, NEXT),
        ),
        at="antibiotic_time",
        start="earliest_start",
        end="latest_start",
        block=min(window.before_hours * HOUR, window.after_hours * HOUR, DAY),
    )


def _chartdate_midnight() -> Column:
    return col("chartdate").cast("timestamp_ntz")


def _matching_start_ranges(window: CultureWindow) -> Column:
    """Build the inclusive ranges of antibiotic starts that a specimen matches as prior or next.

    A culture taken exactly at the start time is neither prior nor next. A date-only culture is
    matched at day granularity, and is both prior and next for a start on the same day.
    """

    def build_range(
        side: str, origin: Column, start_offset: timedelta, end_offset: timedelta
    ) -> Column:
        return struct(
            lit(side).alias("side"),
            shift(origin, start_offset).alias("earliest_start"),
            shift(origin, end_offset).alias("latest_start"),
        )

    before = window.before_hours * HOUR
    after = window.after_hours * HOUR
    days_before, days_after = (math.ceil(span / DAY) * DAY for span in (before, after))
    culture_time = col("charttime")
    end_of_day = DAY - MICROSECOND
    timestamp_ranges = array(
        build_range(PRIOR, culture_time, MICROSECOND, before),
        build_range(NEXT, culture_time, -after, -MICROSECOND),
    )
    date_ranges = array(
        build_range(
            PRIOR, _chartdate_midnight(), timedelta(0), days_before + end_of_day
        ),
        build_range(NEXT, _chartdate_midnight(), -days_after, end_of_day),
    )
    return when(culture_time.isNotNull(), timestamp_ranges).otherwise(date_ranges)


def with_suspicion(
    starts: DataFrame,
    culture_results: DataFrame,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Add the suspected infection flag, time and culture fields to distinct antibiotic starts.

    The suspicion time is the prior culture's time, or the start time if there is none. Each
    culture field falls back from the prior to the next culture independently. A start is
    flagged only if at least one of the two has a specimen description.
    """

    def coalesce_culture_field(field: str) -> Column:
        return coalesce(f"prior_culture.{field}", f"next_culture.{field}")

    is_suspected = coalesce_culture_field("specimen").isNotNull()
    suspicion_time = coalesce("prior_culture.time", "antibiotic_time")
    return match_cultures(starts, aggregate_specimens(culture_results), window).select(
        *starts.columns,
        flag(is_suspected).alias("suspected_infection"),
        when(is_suspected, suspicion_time).alias("suspected_infection_time"),
        coalesce_culture_field("time").alias("culture_time"),
        coalesce_culture_field("specimen").alias("specimen"),
        coalesce_culture_field("positive_culture").alias("positive_culture"),
    )


def flag_suspected_infections(
    numbered_orders: DataFrame,
    culture_results: DataFrame,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Add the suspicion columns to numbered orders. Orders that share a start are matched once."""
    join_keys = ["subject_id", "antibiotic_time"]
    flagged_starts = with_suspicion(
        numbered_orders.select(*join_keys).dropna().distinct(), culture_results, window
    )
    return lookup_join(numbered_orders, flagged_starts, join_keys).fillna(
        {"suspected_infection": 0}
    )


def suspicion_of_infection(
    orders: DataFrame,
    culture_results: DataFrame,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Return one row per antibiotic order, matched or not, keyed by patient and ``ab_id``."""
    return flag_suspected_infections(assign_order_ids(orders), culture_results, window)


def get_suspicion_times(
    orders: DataFrame,
    culture_results: DataFrame,
    window: CultureWindow = CultureWindow(),
) -> DataFrame:
    """Return distinct suspicion times per ICU stay, avoiding the cost of numbering orders."""
    flagged_starts = with_suspicion(
        get_distinct_order_starts(orders, "stay_id"), culture_results, window
    )
    return (
        flagged_starts.select("stay_id", "suspected_infection_time").dropna().distinct()
    )
