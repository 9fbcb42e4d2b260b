"""Organ dysfunction episodes, antibiotic courses and post-onset SOFA trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lower,
    struct,
    trim,
    when,
)

from onsetflow.functions.times import DAY, HOUR, shift
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ordered import with_session_number
from onsetflow.plans.cohort.actions import filter_systemic_orders
from onsetflow.plans.cohort.onset import (
    MIN_DYSFUNCTION_SCORE,
    filter_dysfunction_scores,
)

_FOLLOW_UP_DAYS = (1, 2, 3)


def build_dysfunction_episodes(
    sofa: DataFrame, min_score: int = MIN_DYSFUNCTION_SCORE
) -> DataFrame:
    """Merge adjacent or overlapping qualifying intervals into episodes.

    A missing score or one below ``min_score`` ends an episode.
    """
    scores = filter_dysfunction_scores(sofa, min_score).select(
        "stay_id", "starttime", "endtime", "sofa_score"
    )
    sessionized = with_session_number(
        scores, "episode_no", ["stay_id"], start="starttime", end="endtime"
    )
    return sessionized.groupBy("stay_id", "episode_no").agg(
        F.min("starttime").alias("episode_start"),
        F.max("endtime").alias("episode_end"),
        count("*").alias("n_intervals"),
        F.max("sofa_score").alias("peak_score"),
    )


def build_antibiotic_courses(orders: DataFrame, max_pause_hours: int = 24) -> DataFrame:
    """Sessionize each patient's systemic orders into courses, so renewals are not new initiations.

    Orders repeated across stays are deduplicated. A stop time that is null or precedes the start
    time defaults to the start time.
    """
    deduplicated_orders = (
        filter_systemic_orders(orders)
        .filter(isnotnull("starttime"))
        .select(
            "subject_id",
            lower(trim("antibiotic")).alias("drug"),
            "starttime",
            greatest("starttime", "stoptime").alias("endtime"),
        )
        .distinct()
    )
    sessionized = with_session_number(
        deduplicated_orders,
        "course_no",
        ["subject_id"],
        start="starttime",
        end="endtime",
        max_gap=max_pause_hours * HOUR,
    )
    return sessionized.groupBy("subject_id", "course_no").agg(
        F.min("starttime").alias("initiation_time"),
        F.max("endtime").alias("course_end"),
        count("*").alias("n_orders"),
        count_distinct("drug").alias("n_drugs"),
    )


def compute_sofa_trajectory(onsets: DataFrame, sofa: DataFrame) -> DataFrame:
    """Return the SOFA score at onset, its daily peak for three days after, and a worsened flag."""
    score_time = col("endtime")
    score = col("sofa_24hours")
    day_filters = {
        f"peak_day{day}": (score_time > shift("onset_time", (day - 1) * DAY))
        & (score_time <= shift("onset_time", day * DAY))
        for day in _FOLLOW_UP_DAYS
    }
    score_up_to_onset = when(
        score_time <= col("onset_time"), struct("endtime", "starttime", score)
    )
    trajectory = (
        lookup_join(sofa.filter(score.isNotNull()), onsets, ["stay_id"], "inner")
        .groupBy("stay_id")
        .agg(
            F.max(score_up_to_onset)["sofa_24hours"].alias("onset_score"),
            *(
                F.max(when(on_day, score)).alias(name)
                for name, on_day in day_filters.items()
            ),
        )
    )
    worsened = greatest(*day_filters) - col("onset_score") >= MIN_DYSFUNCTION_SCORE
    return onsets.join(trajectory, "stay_id", "left").withColumn(
        "worsened", worsened.cast("int")
    )
