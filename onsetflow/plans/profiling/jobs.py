"""Entry points for the chart profiling jobs."""

from pyspark.sql import DataFrame, SparkSession

from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.readings import get_vital_readings
from onsetflow.plans.profiling.chart import (
    estimate_coverage,
    profile_storage_delays,
    compute_sampling_gaps,
    compute_value_quantiles,
)
from onsetflow.plans.profiling.signals import (
    count_range_check_results,
    compute_source_agreement,
)
from onsetflow.sources.inputs import Inputs, read_input, read_inputs


def plausibility_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the values that pass and fail each signal's range check, for both sources."""
    return count_range_check_results(
        *read_inputs(spark, inputs, "chartevents", "signal_specs")
    )


def arterial_cuff_agreement(
    spark: SparkSession, inputs: Inputs, *, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Measure how much a signal shifts when fusion switches between arterial and cuff readings."""
    chart, specs = read_inputs(spark, inputs, "chartevents", "signal_specs")
    return compute_source_agreement(chart, specs, bin_minutes)


def vital_sampling_gaps(
    spark: SparkSession, inputs: Inputs, *, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Summarize sampling gaps and bin coverage per stay and vital."""
    return compute_sampling_gaps(
        get_vital_readings(read_input(spark, inputs, "chartevents")), bin_minutes
    )


def item_value_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate value quantiles per item to expose outliers and mixed units."""
    return compute_value_quantiles(read_input(spark, inputs, "chartevents"))


def item_coverage_estimates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of stays and stay-hours in which each item is charted."""
    return estimate_coverage(read_input(spark, inputs, "chartevents"))


def charting_delay_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile storage delays of readings to help tune the streaming jobs' allowed lateness."""
    return profile_storage_delays(
        get_vital_readings(read_input(spark, inputs, "chartevents"))
    )
