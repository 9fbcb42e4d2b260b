"""Sepsis-3 onset: a stay's first suspected infection with organ dysfunction in its time window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct

from onsetflow.codes import ORGANS
from onsetflow.functions.measures import Measures, min_measure
from onsetflow.functions.times import HOUR
from onsetflow.operators.sliding import aggregate_window

MIN_DYSFUNCTION_SCORE = 2


@dataclass(frozen=True)
class OnsetRule:
    """SOFA threshold for organ dysfunction, and its time window around a suspected infection."""

    min_score: int = MIN_DYSFUNCTION_SCORE
    before_hours: int = 48
    after_hours: int = 24


def filter_dysfunction_scores(
    sofa: DataFrame, min_score: int = MIN_DYSFUNCTION_SCORE
) -> DataFrame:
    """Return the SOFA intervals with a total score of at least ``min_score``.

    Sepsis-3 requires a two-point increase. The pre-admission baseline is unknown and assumed to be 0.
    """
    return sofa.filter(col("sofa_24hours") >= min_score).select(
        "stay_id",
        "starttime",
        "endtime",
        *(col(f"{organ}_24hours").alias(organ) for organ in ORGANS),
        col("sofa_24hours").alias("sofa_score"),
    )


def with_score_window_aggregates(
    suspicions: DataFrame, scores: DataFrame, measures: Measures, rule: OnsetRule
) -> DataFrame:
    """Add ``measures`` to each suspicion, aggregating its stay's scores in the rule's window."""
    return aggregate_window(
        suspicions,
        scores,
        ["stay_id"],
        measures,
        at="suspected_infection_time",
        time="endtime",
        before=rule.before_hours * HOUR,
        after=rule.after_hours * HOUR,
    )


def find_first_onsets(
    suspicions: DataFrame, sofa: DataFrame, rule: OnsetRule = OnsetRule()
) -> DataFrame:
    """Return each stay's earliest suspicion with a qualifying score, and the earliest such score.

    ``suspicions`` must have one row per stay and ``suspected_infection_time``. The onset is
    ``sofa_time``, the end of the score's interval, which may precede the suspicion.
    """
    score_struct = struct(
        col("endtime").alias("sofa_time"), "starttime", "sofa_score", *ORGANS
    )
    scores = filter_dysfunction_scores(sofa, rule.min_score)
    scored_suspicions = with_score_window_aggregates(
        suspicions, scores, {"score": min_measure(score_struct)}, rule
    )
    candidates = scored_suspicions.filter(isnotnull("score")).select(
        *suspicions.columns, "score.*"
    )
    onset_struct = struct(*candidates.drop("stay_id", "starttime").columns)
    first_onset = min_by(onset_struct, "suspected_infection_time").alias("first")
    return candidates.groupBy("stay_id").agg(first_onset).select("stay_id", "first.*")


def build_sepsis_cohort(
    flagged_orders: DataFrame, sofa: DataFrame, rule: OnsetRule = OnsetRule()
) -> DataFrame:
    """Return one row per stay with an onset, given orders with suspected infection flags."""
    keys = ["stay_id", "suspected_infection_time"]
    order_struct = struct(
        "antibiotic_time", "culture_time", "ab_id", "subject_id", "suspected_infection"
    )
    suspicions = (
        flagged_orders.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(order_struct).alias("first_order"))
        .select(*keys, "first_order.*")
    )
    return find_first_onsets(suspicions, sofa, rule).select(
        "subject_id",
        "stay_id",
        "antibiotic_time",
        "culture_time",
        "suspected_infection_time",
        "sofa_time",
        "sofa_score",
        *ORGANS,
        (col("suspected_infection") == 1).alias("sepsis3"),
    )


def get_earliest_onsets(cohort: DataFrame) -> DataFrame:
    """Return each stay's earliest ``sofa_time`` as ``onset_time``, from any onset list.

    Manually maintained lists contain duplicate stays and missing values. Rows with a null
    ``stay_id`` or ``sofa_time`` are dropped.
    """
    valid_onsets = cohort.filter(isnotnull("stay_id") & isnotnull("sofa_time"))
    return valid_onsets.groupBy("stay_id").agg(F.min("sofa_time").alias("onset_time"))
