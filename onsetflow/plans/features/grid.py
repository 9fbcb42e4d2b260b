"""Dense time grids aligned to an anchor time rather than to clock boundaries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from onsetflow.codes import POOLED_VITAL_ITEMS, VitalItems
from onsetflow.functions.times import (
    HOUR,
    MINUTE,
    MICROSECOND,
    elapsed_whole,
    interval,
    shift,
)
from onsetflow.operators.joins import range_join
from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.readings import (
    RANGE_JOIN_BUCKET_SIZE,
    LOOKBACK_HOURS,
    get_vital_readings,
    vital_values,
)


@dataclass(frozen=True)
class Grid:
    """Fixed-width time steps, indexed from 0, that start ``lookback_hours`` before an anchor.

    With ``include_anchor_bin``, the last step contains the anchor itself. That step extends past
    the anchor, so it must be excluded from training data to avoid leakage.
    """

    lookback_hours: int = LOOKBACK_HOURS
    bin_minutes: int = BIN_MINUTES
    include_anchor_bin: bool = False

    def __post_init__(self) -> None:
        if self.bin_minutes <= 0 or self.n_steps <= 0:
            raise ValueError(f"the grid has no steps: {self}")

    @property
    def n_steps(self) -> int:
        return self.lookback_hours * 60 // self.bin_minutes + self.include_anchor_bin

    def steps(self) -> Column:
        """Return all step indices as an array column."""
        return sequence(lit(0).cast("long"), lit(self.n_steps - 1).cast("long"))

    def minutes_from_anchor(self) -> Column:
        """Return the offset in minutes from the anchor to the start of each row's ``step``."""
        return col("step") * self.bin_minutes - self.lookback_hours * 60

    def aggregate(
        self,
        anchors: DataFrame,
        events: DataFrame,
        anchor_col: str,
        *aggregates: Column,
    ) -> DataFrame:
        """Bin each stay's events by ``charttime`` and aggregate per anchor row and ``step``."""
        step_size = self.bin_minutes * MINUTE
        start = shift(anchor_col, -self.lookback_hours * HOUR)
        end = shift(start, self.n_steps * step_size - MICROSECOND)
        events_in_range = range_join(
            events,
            anchors,
            ["stay_id"],
            time="charttime",
            start=start,
            end=end,
            block=RANGE_JOIN_BUCKET_SIZE,
        )
        step = elapsed_whole(start, "charttime", step_size).alias("step")
        return events_in_range.groupBy(*anchors.columns, step).agg(*aggregates)


def compute_step_means(
    anchors: DataFrame,
    chart_events: DataFrame,
    anchor_col: str,
    grid: Grid,
    items: VitalItems,
) -> DataFrame:
    """Compute one ``<vital>_mean`` column per vital for the steps with at least one reading."""
    mean_cols = (
        avg(value).alias(f"{vital}_mean")
        for vital, value in vital_values(items).items()
    )
    return grid.aggregate(
        anchors, get_vital_readings(chart_events, items), anchor_col, *mean_cols
    )


def compute_dense_means(
    onsets: DataFrame,
    chart_events: DataFrame,
    grid: Grid,
    items: VitalItems = POOLED_VITAL_ITEMS,
) -> DataFrame:
    """Resample vitals to one row per onset and step, with the step's start as ``charttime``.

    A vital's mean is null for steps in which it has no readings.
    """
    onset_steps = onsets.withColumn("step", explode(grid.steps()))
    step_means = compute_step_means(onsets, chart_events, "onset_time", grid, items)
    offset_minutes = grid.minutes_from_anchor()
    return onset_steps.join(step_means, onset_steps.columns, "left").select(
        "stay_id",
        (col("onset_time") + interval(MINUTE) * offset_minutes).alias("charttime"),
        offset_minutes.alias("minutes_from_onset"),
        *(f"{vital}_mean" for vital in items),
    )


def forward_fill(dense_means: DataFrame, vitals: Iterable[str]) -> DataFrame:
    """Forward-fill and unpivot the output of :func:`compute_dense_means`.

    Returns one row per step and vital, with the latest non-null mean and its age in minutes.
    """
    fill_window = Window.partitionBy("stay_id").orderBy("minutes_from_onset")
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset_minutes = col("minutes_from_onset")

    def fill_vital(vital: str) -> Column:
        mean = col(f"{vital}_mean")
        last_observed_offset = F.max(when(mean.isNotNull(), offset_minutes)).over(
            fill_window
        )
        return struct(
            lit(vital).alias("vital"),
            offset_minutes,
            mean.isNotNull().alias("observed"),
            last(mean, ignorenulls=True).over(fill_window).alias("filled_val"),
            (offset_minutes - last_observed_offset).alias("minutes_stale"),
        )

    filled_steps = dense_means.select(
        "stay_id", array(*map(fill_vital, vitals)).alias("vitals")
    )
    return filled_steps.select("stay_id", inline("vitals"))
