"""Profile the effect of range checks and source fusion on the configured signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    size,
    stddev_samp,
    when,
)

from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.fusion import (
    SOURCES,
    is_plausible,
    get_signal_readings,
    join_signal_specs,
)


def count_range_check_results(chart: DataFrame, specs: DataFrame) -> DataFrame:
    """Count null, below-range, above-range and in-range values per signal and source."""
    value = col("valuenum")
    conditions = {
        "n_null": value.isNull(),
        "n_below": value < col("min_value"),
        "n_above": value > col("max_value"),
        "n_kept": is_plausible(),
    }
    keys = ["signal_name", "source"]
    counts = (
        join_signal_specs(chart, specs)
        .groupBy(*keys, "stay_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count_if(col("n_kept") > 0).alias("n_stays"),
        )
    )
    signal_sources = specs.select(
        "signal_name", explode(lit(list(SOURCES))).alias("source")
    )
    return signal_sources.join(counts, keys, "left").fillna(0)


def compute_source_agreement(
    chart: DataFrame, specs: DataFrame, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Summarize the arterial mean minus the cuff mean per signal, over bins with both sources."""
    arterial_mean, cuff_mean = (
        avg(when(col("source") == name, col("valuenum"))) for name in SOURCES
    )
    dual_source_specs = specs.filter(
        (size("arterial_items") > 0) & (size("cuff_items") > 0)
    )
    return (
        get_signal_readings(chart, dual_source_specs, bin_minutes)
        .groupBy("signal_name", "stay_id", "bin_start")
        .agg((arterial_mean - cuff_mean).alias("difference"))
        .filter(isnotnull("difference"))
        .groupBy("signal_name")
        .agg(
            count("*").alias("n_bins"),
            count_distinct("stay_id").alias("n_stays"),
            avg("difference").alias("bias"),
            avg(F.abs("difference")).alias("mean_abs_diff"),
            stddev_samp("difference").alias("std_diff"),
        )
    )
