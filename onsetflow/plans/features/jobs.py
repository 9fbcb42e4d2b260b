"""Entry points that build vital-sign features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from onsetflow.codes import POOLED_VITAL_ITEMS, VITAL_ITEMS, VitalItems
from onsetflow.operators.changes import diff_snapshots
from onsetflow.plans.cohort.onset import get_earliest_onsets, build_sepsis_cohort
from onsetflow.plans.cohort.suspicion import suspicion_of_infection
from onsetflow.plans.cohort.tables import (
    get_cohort_export_folder,
    get_cohort_table,
    read_onsets,
    get_suspicion_table,
)
from onsetflow.plans.features import bins, fusion
from onsetflow.plans.features.bins import BIN_KEYS, BIN_MINUTES
from onsetflow.plans.features.fusion import MEAN_PRESSURE, SYSTOLIC_PRESSURE, Signal
from onsetflow.plans.features.grid import Grid, compute_dense_means, forward_fill
from onsetflow.plans.features.readings import (
    LOOKBACK_HOURS,
    build_irregular_series,
    compute_lookback_bounds,
    get_vital_readings,
)
from onsetflow.plans.features.refresh import merge_readings, build_mergeable_features
from onsetflow.plans.ingest.onset_lists import filter_valid_lines, import_onset_list
from onsetflow.sources.csv_files import create_csv_writer, read_csv
from onsetflow.sources.files import Location, compute_fingerprint
from onsetflow.sources.inputs import (
    Inputs,
    read_validated_inputs,
    read_input,
    read_inputs,
)
from onsetflow.sources.late_rows import Delivery
from onsetflow.sources.store import Store


def _load_onsets_and_chart(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return read_onsets(spark, inputs), read_input(spark, inputs, "chartevents")


def _write_signal_features(
    store: Store,
    onsets: DataFrame,
    chart: DataFrame,
    signal: Signal,
    lookback_hours: int,
    bin_minutes: int,
) -> DataFrame:
    specs = fusion.create_signal_specs(store.spark, signal)
    features = fusion.compute_fused_features(
        onsets, chart, specs, lookback_hours, bin_minutes
    )
    sorted_df = features.drop("signal_name").orderBy("stay_id", "bin_start")
    return store.table(f"fused_{signal.signal_name}_features").replace(sorted_df)


def vital_bin_features(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    items: VitalItems = VITAL_ITEMS,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Write each vital's statistics, slope and delta per bin of the pre-onset lookback window."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    readings = get_vital_readings(chart, items)
    features = bins.compute_vital_features(
        onsets, readings, lookback_hours, bin_minutes
    )
    return (
        Store(spark, output)
        .table("vital_bin_features")
        .replace(features.orderBy(*BIN_KEYS))
    )


def vital_bins_custom_size(
    spark: SparkSession,
    inputs: Inputs,
    *,
    lookback_hours: int = 6,
    bin_minutes: int = 25,
) -> DataFrame:
    """Compute pre-onset features with a custom lookback and bin size, without writing them."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    features = bins.compute_vital_features(
        onsets, get_vital_readings(chart), lookback_hours, bin_minutes
    )
    return features.drop("bin_end")


def wide_bin_features(
    spark: SparkSession, inputs: Inputs, *, items: VitalItems = VITAL_ITEMS
) -> DataFrame:
    """Pivot the pre-onset features of all vitals to wide format, with one row per bin."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    return bins.pivot_vital_features(
        bins.compute_vital_features(onsets, get_vital_readings(chart, items)), items
    )


def celsius_temperature_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pre-onset temperature features in Celsius; the default features mix in Fahrenheit."""
    return bins.compute_celsius_features(*_load_onsets_and_chart(spark, inputs))


def fused_sbp_features(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    signal: Signal = SYSTOLIC_PRESSURE,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Write pre-onset features for a range-checked signal, preferring arterial to cuff readings."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    return _write_signal_features(
        Store(spark, output), onsets, chart, signal, lookback_hours, bin_minutes
    )


def csv_cohort_map_features(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    csv: Location | None = None,
    signal: Signal = MEAN_PRESSURE,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Write fused mean arterial pressure features for the valid lines of a CSV onset list."""
    store = Store(spark, output)
    parsed_df = import_onset_list(store, inputs, csv)
    onsets = get_earliest_onsets(filter_valid_lines(parsed_df))
    chart = read_input(spark, inputs, "chartevents")
    return _write_signal_features(
        store, onsets, chart, signal, lookback_hours, bin_minutes
    )


def fused_signal_features(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Write fused pre-onset features for all configured signals in one scan of ``chartevents``."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    specs = read_input(spark, inputs, "signal_specs")
    features = fusion.compute_fused_features(
        onsets, chart, specs, lookback_hours, bin_minutes
    )
    return Store(spark, output).table("fused_signal_features").replace(features)


def vital_grid(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    items: VitalItems = POOLED_VITAL_ITEMS,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
    include_onset_bin: bool = True,
) -> DataFrame:
    """Write a dense, onset-aligned grid of vital means. The onset bin extends past the onset."""
    grid = Grid(lookback_hours, bin_minutes, include_onset_bin)
    means = compute_dense_means(*_load_onsets_and_chart(spark, inputs), grid, items)
    sorted_df = means.withColumn("label", lit(1)).orderBy("stay_id", "charttime")
    return Store(spark, output).table("vital_grid").replace(sorted_df)


def grid_forward_fill(
    spark: SparkSession,
    inputs: Inputs,
    *,
    items: VitalItems = POOLED_VITAL_ITEMS,
    grid: Grid = Grid(),
) -> DataFrame:
    """Forward-fill each vital's mean in the pre-onset grid and add the age of each value."""
    return forward_fill(
        compute_dense_means(*_load_onsets_and_chart(spark, inputs), grid, items), items
    )


def observation_bounds(
    spark: SparkSession, inputs: Inputs, *, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return the desired and actual start of the lookback window for each onset."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    return compute_lookback_bounds(onsets, get_vital_readings(chart), lookback_hours)


def lookback_readings(
    spark: SparkSession, inputs: Inputs, *, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return the unbinned readings before each onset, for irregular time series models."""
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    return build_irregular_series(onsets, get_vital_readings(chart), lookback_hours)


def stay_vital_bins(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    resolutions: Sequence[int] = (15, 60, 240),
) -> DataFrame:
    """Write vital statistics over entire stays at several bin sizes, without an anchor time."""
    readings = get_vital_readings(read_input(spark, inputs, "chartevents"))
    table = Store(spark, output).table("stay_vital_bins")
    return table.replace(bins.aggregate_stay_bins(readings, resolutions))


def stay_fused_bins(
    spark: SparkSession, inputs: Inputs, *, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Fuse the sources of all configured signals over entire stays, with or without an onset."""
    chart, specs = read_inputs(spark, inputs, "chartevents", "signal_specs")
    return fusion.compute_stay_fused_levels(chart, specs, bin_minutes)


def vital_bins_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    delivery: Location | None = None,
    late_hours: int = 1,
) -> DataFrame:
    """Merge late-arriving readings into the stored pre-onset features and return the diff.

    ``delivery`` points to readings missing from the stored features; ``chartevents`` is then read
    only for the initial load. If omitted, history is replayed, using readings stored more than
    ``late_hours`` late as the delivery. The onsets must match those used to build the features.
    """
    onsets, chart = _load_onsets_and_chart(spark, inputs)
    table = Store(spark, output).table("mergeable_vital_features", BIN_KEYS)
    if delivery is None:
        batches = [Delivery.replay(chart, "charttime", late_hours, onsets)]
    else:
        batches = Delivery.from_files(chart, "chartevents", delivery, table)
    initial_snapshot = batches[0].state_before(
        table,
        lambda: build_mergeable_features(onsets, get_vital_readings(batches[0].known)),
    )
    for batch in batches:
        merge_readings(table, onsets, get_vital_readings(batch.rows), batch.tag)
    old_df = bins.as_positive_samples(initial_snapshot)
    new_df = bins.as_positive_samples(table.read())
    changes = diff_snapshots(old_df, new_df, BIN_KEYS, ["count_val", "prev_last_val"])
    return changes.select(*BIN_KEYS, "new.*", "action")


def onset_features_end_to_end(
    spark: SparkSession,
    inputs: Inputs,
    output: Location | None = None,
    *,
    lookback_hours: int = LOOKBACK_HOURS,
    bin_minutes: int = BIN_MINUTES,
) -> DataFrame:
    """Build and write pre-onset features from orders, cultures and SOFA scores in resumable stages.

    Each stage is tagged with a fingerprint of its input files. Rerunning with the same output
    skips completed stages whose inputs have not changed.
    """
    table_names = ("antibiotic", "microbiologyevents", "sofa", "chartevents")
    orders, culture_results, sofa, chart = read_validated_inputs(
        spark, inputs, *table_names
    )
    store = Store(spark, output)

    cohort_tag = compute_fingerprint(orders, culture_results, sofa)
    suspicion = get_suspicion_table(store).replace_once(
        cohort_tag, lambda: suspicion_of_infection(orders, culture_results)
    )
    cohort = get_cohort_table(store).replace_once(
        cohort_tag, lambda: build_sepsis_cohort(suspicion, sofa)
    )
    export_path = get_cohort_export_folder(store).write(
        create_csv_writer(cohort), cohort_tag
    )

    def build_features() -> DataFrame:
        onsets = get_earliest_onsets(read_csv(spark, export_path, cohort.schema))
        features = bins.compute_vital_features(
            onsets, get_vital_readings(chart), lookback_hours, bin_minutes
        )
        return features.orderBy(*BIN_KEYS)

    feature_tag = (
        f"{cohort_tag}.{compute_fingerprint(chart)}.{lookback_hours}.{bin_minutes}"
    )
    return store.table("vital_bin_features").replace_once(feature_tag, build_features)
