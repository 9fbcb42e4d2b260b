"""Data quality checks for the inputs of the cohort and feature jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from onsetflow.codes import ORGANS
from onsetflow.functions.numeric import row_sum
from onsetflow.operators.joins import lookup_join

CHECKED_TABLES = (
    "antibiotic",
    "microbiologyevents",
    "sofa",
    "chartevents",
    "cohort",
    "icustays",
)

_SPECIMEN_FIELDS = ("subject_id", "hadm_id", "chartdate", "charttime", "spec_type_desc")


@dataclass(frozen=True, eq=False)
class TableCheck:
    """A table's rows, the same rows enriched for validation, and each rule's failure condition."""

    rows: DataFrame
    rows_in_context: DataFrame
    rules: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return each invalid row once per failed ``rule``. A null condition counts as a pass."""
        failed_rules = array(
            *(when(condition, rule) for rule, condition in self.rules.items())
        )
        invalid_df = self.rows_in_context.filter(reduce(or_, self.rules.values()))
        exploded_df = invalid_df.select(
            *self.rows.columns, explode(failed_rules).alias("rule")
        )
        return exploded_df.filter(isnotnull("rule"))

    def report(self, failures: DataFrame) -> DataFrame:
        """Return checked and failed row counts per rule, including rules with no failures."""
        rule_counts = (
            struct(
                lit(rule).alias("rule"), count_if(col("rule") == rule).alias("n_failed")
            )
            for rule in self.rules
        )
        counts_df = failures.agg(array(*rule_counts).alias("rules")).select(
            inline("rules")
        )
        n_checked = self.rows.agg(count("*")).scalar()
        return counts_df.select("rule", n_checked.alias("n_checked"), "n_failed")


def input_checks(
    orders: DataFrame,
    culture_results: DataFrame,
    sofa: DataFrame,
    chart: DataFrame,
    cohort: DataFrame,
    stays: DataFrame,
) -> dict[str, TableCheck]:
    """Build the checks, keyed by table name. Arguments are in :data:`CHECKED_TABLES` order."""
    stay_intervals = stays.select("stay_id", "intime", "outtime")
    return {
        "antibiotic": _check_orders(orders),
        "microbiologyevents": _check_results(culture_results),
        "sofa": _check_scores(sofa),
        "chartevents": _check_chart(chart, stay_intervals),
        "cohort": _check_cohort(cohort, stay_intervals),
    }


def _check_orders(orders: DataFrame) -> TableCheck:
    rules = {
        "antibiotic_no_start": isnull("starttime"),
        "antibiotic_backwards": col("stoptime") < col("starttime"),
    }
    return TableCheck(orders, orders, rules)


def _check_results(culture_results: DataFrame) -> TableCheck:
    has_conflict = reduce(
        or_, (F.min(field) != F.max(field) for field in _SPECIMEN_FIELDS)
    )
    specimens = culture_results.groupBy("micro_specimen_id").agg(
        has_conflict.alias("disagree")
    )
    enriched_df = lookup_join(
        culture_results, specimens.filter("disagree"), ["micro_specimen_id"]
    )
    return TableCheck(
        culture_results, enriched_df, {"specimen_conflict": col("disagree")}
    )


def _check_scores(sofa: DataFrame) -> TableCheck:
    subscore_sum = row_sum(col(f"{organ}_24hours").cast("long") for organ in ORGANS)
    return TableCheck(
        sofa, sofa, {"sofa_total": ~subscore_sum.eqNullSafe(col("sofa_24hours"))}
    )


def _check_chart(chart: DataFrame, stay_intervals: DataFrame) -> TableCheck:
    chart_time = col("charttime")
    rules = {
        "chart_unknown_stay": isnull("intime"),
        "chart_outside_stay": (chart_time < col("intime"))
        | (chart_time > col("outtime")),
    }
    return TableCheck(chart, lookup_join(chart, stay_intervals, ["stay_id"]), rules)


def _check_cohort(cohort: DataFrame, stay_intervals: DataFrame) -> TableCheck:
    stay_counts = cohort.groupBy("stay_id").agg(count("stay_id").alias("n_listed"))
    rules = {
        "cohort_unusable": isnull("sofa_time") | isnull("intime"),
        "cohort_repeated_stay": col("n_listed") > 1,
    }
    enriched_df = lookup_join(
        cohort, stay_counts.join(stay_intervals, "stay_id", "left"), ["stay_id"]
    )
    return TableCheck(cohort, enriched_df, rules)
