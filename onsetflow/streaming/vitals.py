"""Streaming aggregation of chart events into binned vital signs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from onsetflow.codes import VITAL_ITEMS
from onsetflow.functions.measures import (
    max_measure,
    mean_measures,
    mean_of,
    count_measure,
)
from onsetflow.functions.times import (
    HOUR,
    arrived_late,
    boundaries_crossed,
    floor_time,
    shift,
    window_start,
)
from onsetflow.functions.vectors import VectorMean
from onsetflow.operators.series import STATISTICS, sample, with_statistics
from onsetflow.plans.features.bins import BIN_KEYS, reading_measures
from onsetflow.plans.features.fusion import (
    split_measures_by_source,
    compute_fused_levels,
    level_measures,
)
from onsetflow.plans.features.readings import get_vital_readings, vital_values
from onsetflow.plans.features.trends import TRENDS, change, trend_measures
from onsetflow.plans.notes.pooling import filter_embedded_notes
from onsetflow.sources.store import Table
from onsetflow.streaming.state import accumulated, revised_series, stored_beside


def update_bins(bins: Table, readings: DataFrame, tag: str) -> None:
    """Upsert the statistics and slope for each stay, vital and ``bin_start``."""
    summaries = accumulated(
        bins, readings, reading_measures(), tag, outline=True, witness="last"
    )
    bins.upsert(with_statistics(summaries, boundaries_crossed), tag)


@dataclass(frozen=True, eq=False)
class BinFinalizer:
    """Publishes each bin once, when ``clock`` reaches its end plus the allowed lateness.

    ``patience`` is the allowed lateness. ``clock`` tracks the maximum storetime seen and ignores
    charttime. Every reading is aggregated into ``published`` or ``open_bins``, or quarantined in
    ``set_aside`` with a reason: ``late`` if it exceeded the allowed lateness, or ``closed`` if it
    was delivered after its bin was published.
    """

    published: Table
    open_bins: Table
    set_aside: Table
    clock: Table
    size: timedelta
    patience: timedelta

    def gather(self, readings: DataFrame, tag: str) -> None:
        """Aggregate readings into open bins, quarantining late ones and those for closed bins."""
        clock_rows = readings.withColumn(self.clock.keys[0], lit(0))
        self.clock.upsert(
            accumulated(self.clock, clock_rows, {"now": max_measure("storetime")}, tag),
            tag,
        )

        flagged = readings.withColumn("reason", lit(None).cast("string"))
        if self.published.exists():
            closed_bins = stored_beside(self.published, readings, "stay_id")
            closed_flags = closed_bins.select(*BIN_KEYS, lit("closed").alias("reason"))
            flagged = readings.join(closed_flags, list(BIN_KEYS), "left").select(
                flagged.columns
            )
        is_late = arrived_late("charttime", "storetime", self.patience)
        flagged = flagged.withColumn(
            "reason", when(is_late, "late").otherwise(col("reason"))
        )
        self.set_aside.append(flagged.filter(isnotnull("reason")), tag)
        accepted = flagged.filter(isnull("reason"))
        self.open_bins.upsert(
            accumulated(self.open_bins, accepted, reading_measures(), tag), tag
        )

    def publish(self) -> None:
        """Move bins whose allowed lateness has elapsed from ``open_bins`` to ``published``."""
        tag = f"after.{self.clock.latest_tag()}"
        max_storetime = self.clock.read().select("now").scalar()
        is_due = shift("bin_start", self.size + self.patience) <= max_storetime
        due_bins = self.open_bins.read(before=tag).filter(is_due)
        finalized_bins = with_statistics(due_bins, boundaries_crossed).select(
            *BIN_KEYS, *STATISTICS, "slope"
        )
        self.published.append(finalized_bins, tag)
        self.open_bins.upsert(due_bins, tag, delete=lit(True))


def update_fused_bins(bins: Table, readings: DataFrame, tag: str) -> None:
    """Upsert one signal's fused level from the preferred source, keeping state for both sources."""
    source_aggregates = accumulated(
        bins, readings, split_measures_by_source(level_measures()), tag
    )
    bins.upsert(compute_fused_levels(source_aggregates).drop("sum_val", "last"), tag)


def update_deltas(
    deltas: Table, latest: Table, readings: DataFrame, tag: str, bin_size: timedelta
) -> None:
    """Upsert each bin's last value and its delta from the previous non-empty bin."""
    measures = {"last": max_measure(sample("charttime", "valuenum"))}
    last = col("last")
    previous = col("earlier_last")
    delta_columns = {
        "last_val": last["value"],
        "prev_bin_start": floor_time(previous["time"], bin_size),
        "prev_last_val": previous["value"],
        "delta_last": last["value"] - previous["value"],
    }
    changed_bins = revised_series(
        deltas, latest, readings, measures, tag, witness="last"
    )
    deltas.upsert(changed_bins.withColumns(delta_columns), tag)


def update_warnings(
    windows: Table, warnings: Table, readings: DataFrame, tag: str
) -> None:
    """Upsert warnings for adverse trends, and delete those that later readings invalidate."""
    measures = {"count_val": count_measure(), **trend_measures()}
    updated_windows = windows.upsert(accumulated(windows, readings, measures, tag), tag)
    window_trends = updated_windows.select(
        *warnings.keys,
        "count_val",
        col("first.value").alias("first_val"),
        col("last.value").alias("last_val"),
        change("first", "last").alias("change"),
    )
    should_warn = coalesce(
        *(when(col("vital") == t.vital, t.is_worrying(col("change"))) for t in TRENDS)
    )
    updates = window_trends.filter(should_warn)
    if warnings.exists(before=tag):
        active_warnings = stored_beside(warnings, updated_windows, "stay_id", tag)
        retractions = window_trends.filter(~should_warn).join(
            active_warnings, warnings.keys, "left_semi"
        )
        updates = updates.unionByName(retractions)
    warnings.upsert(updates, tag, delete=~should_warn)


def build_multimodal_stream(chart_events: DataFrame, notes: DataFrame) -> DataFrame:
    """Union vital readings and embedded notes into one stream and add ``hour_start``."""
    readings = get_vital_readings(chart_events).select(
        "stay_id", "charttime", "itemid", "valuenum"
    )
    embeddings = filter_embedded_notes(notes).select(
        "stay_id", "charttime", "embedding"
    )
    combined = readings.unionByName(embeddings, allowMissingColumns=True)
    return combined.withColumn("hour_start", window_start("charttime", HOUR))


def update_multimodal(
    hours: Table, batch_df: DataFrame, tag: str, embedding_size: int
) -> None:
    """Upsert each stay's hourly sums and counts of vitals and note embeddings."""
    measures = mean_measures(vital_values(VITAL_ITEMS))
    measures |= VectorMean("embedding", embedding_size).measures()
    hours.upsert(accumulated(hours, batch_df, measures, tag), tag)


def compute_hourly_means(hours: DataFrame, embedding_size: int) -> DataFrame:
    """Compute hourly means from the sums and counts written by :func:`update_multimodal`."""
    embedding_mean = VectorMean("embedding", embedding_size)
    return hours.select(
        "stay_id",
        "hour_start",
        *(mean_of(vital).alias(f"{vital}_mean") for vital in VITAL_ITEMS),
        zeroifnull(embedding_mean.weight_column).alias("n_notes"),
        embedding_mean.result().alias("note_embedding"),
    )
