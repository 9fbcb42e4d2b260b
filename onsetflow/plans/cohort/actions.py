"""The two clinical actions that signal a strong suspicion: blood culture, systemic antibiotic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from onsetflow.codes import BLOOD_SPECIMENS, SYSTEMIC_ROUTES
from onsetflow.functions import ColumnOrName, as_column
from onsetflow.functions.measures import Measures, to_agg_columns, min_measure
from onsetflow.functions.text import is_one_of
from onsetflow.operators.joins import lookup_join

CULTURE, ANTIBIOTIC = ACTIONS = ("culture", "antibiotic")
_FIRST_TIME_COLUMNS = {action: f"first_{action}_time" for action in ACTIONS}


def filter_blood_cultures(culture_results: DataFrame) -> DataFrame:
    return culture_results.filter(is_one_of("spec_type_desc", BLOOD_SPECIMENS))


def filter_systemic_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_one_of("route", SYSTEMIC_ROUTES))


def extract_clinical_actions(
    culture_results: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return ``subject_id``, ``action`` and ``action_time`` from batch or streaming inputs.

    Cultures that have a date but no time default to midnight at the start of that date.
    """
    midnight = col("chartdate").cast("date").cast("timestamp_ntz")
    cultures = filter_blood_cultures(culture_results).select(
        "subject_id",
        lit(CULTURE).alias("action"),
        coalesce("charttime", midnight).alias("action_time"),
    )
    antibiotics = filter_systemic_orders(orders).select(
        "subject_id",
        lit(ANTIBIOTIC).alias("action"),
        col("starttime").alias("action_time"),
    )
    return cultures.unionByName(antibiotics).filter(isnotnull("action_time"))


def first_action_measures() -> Measures:
    """Return the ``first_<action>_time`` measures over :func:`extract_clinical_actions` output."""
    return {
        name: min_measure("action_time").only(col("action") == action)
        for action, name in _FIRST_TIME_COLUMNS.items()
    }


def stage_columns() -> dict[str, Column]:
    """Return the care stage columns: stage 1 (early triage) until both actions occur, then 2."""
    culture_time, antibiotic_time = map(col, _FIRST_TIME_COLUMNS.values())
    has_both_actions = culture_time.isNotNull() & antibiotic_time.isNotNull()
    return {
        "stage": when(has_both_actions, 2).otherwise(1),
        "stage_two_since": when(
            has_both_actions, greatest(culture_time, antibiotic_time)
        ),
    }


def get_first_actions(actions: DataFrame) -> DataFrame:
    """Return one row per patient with the earliest timestamp of each action."""
    return actions.groupBy("subject_id").agg(*to_agg_columns(first_action_measures()))


def stage_as_of(df: DataFrame, at: ColumnOrName) -> DataFrame:
    """Null out first-action timestamps later than ``at`` and add the care stage as of that time."""
    as_of_times = {
        name: when(col(name) <= as_column(at), col(name))
        for name in _FIRST_TIME_COLUMNS.values()
    }
    return df.withColumns(as_of_times).withColumns(stage_columns())


def with_care_stage(
    df: DataFrame, first_actions: DataFrame, at: ColumnOrName
) -> DataFrame:
    """Add each patient's :func:`get_first_actions` timestamps and care stage as of ``at``."""
    return stage_as_of(lookup_join(df, first_actions, ["subject_id"]), at)
