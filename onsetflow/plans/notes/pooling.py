"""Pool note embeddings over a bin or window. Notes are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    exp,
    explode,
    isnotnull,
    rint,
    struct,
    zeroifnull,
)

from onsetflow.functions.measures import to_agg_columns, min_measure, count_measure
from onsetflow.functions.times import HOUR, MINUTE, window_start
from onsetflow.functions.vectors import VectorMean, vector_length
from onsetflow.operators.sliding import aggregate_window
from onsetflow.plans.features.bins import BIN_MINUTES
from onsetflow.plans.features.grid import Grid
from onsetflow.plans.features.readings import LOOKBACK_HOURS, with_trailing_aggregates

# A power of two, so division is exact. e^-256 is negligible at double precision, while
# e^(+/-384), the extremes across two adjacent tiers, neither overflows nor underflows.
_TIER_WIDTH = 256.0


def filter_embedded_notes(notes: DataFrame) -> DataFrame:
    """Return notes with a non-null ``stay_id`` and ``embedding``."""
    return notes.filter(isnotnull("stay_id") & isnotnull("embedding"))


def build_embedding_mean(notes: DataFrame) -> VectorMean:
    """Build a vector mean aggregator for the embedding dimension of ``notes``."""
    return VectorMean("embedding", vector_length(notes, "embedding"))


def pool_by_bin(notes: DataFrame, bin_minutes: int = BIN_MINUTES) -> DataFrame:
    """Return note counts and the mean embedding per stay and non-empty clock-aligned bin."""
    mean_agg = build_embedding_mean(notes)
    bin_start = window_start("charttime", bin_minutes * MINUTE).alias("bin_start")
    return (
        notes.filter(isnotnull("stay_id"))
        .groupBy("stay_id", bin_start)
        .agg(count("*").alias("n_notes"), *to_agg_columns(mean_agg.measures()))
        .select(
            "stay_id",
            "bin_start",
            "n_notes",
            zeroifnull(mean_agg.weight_column).alias("n_embedded"),
            mean_agg.result().alias("embedding"),
        )
    )


def with_grid_notes(
    grid_df: DataFrame, onsets: DataFrame, notes: DataFrame, grid: Grid
) -> DataFrame:
    """Add ``n_notes`` and the mean ``note_embedding`` to each bin of a pre-onset grid."""
    mean_agg = build_embedding_mean(notes)
    sums_df = grid.aggregate(
        onsets,
        filter_embedded_notes(notes),
        "onset_time",
        *to_agg_columns(mean_agg.measures()),
    )
    pooled_df = sums_df.select(
        "stay_id",
        grid.minutes_from_anchor().alias("minutes_from_onset"),
        col(mean_agg.weight_column).alias("n_notes"),
        mean_agg.result().alias("note_embedding"),
    )
    return grid_df.join(pooled_df, ["stay_id", "minutes_from_onset"], "left").fillna(
        {"n_notes": 0}
    )


def with_mean_embedding(
    moments: DataFrame, notes: DataFrame, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Add the mean ``note_embedding`` of the stay's notes in the last ``hours`` (null if none)."""
    mean_agg = build_embedding_mean(notes)
    sums_df = with_trailing_aggregates(
        moments, filter_embedded_notes(notes), mean_agg.measures(), hours
    )
    return sums_df.select(*moments.columns, mean_agg.result().alias("note_embedding"))


def attention_pool(
    moments: DataFrame, notes: DataFrame, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Pool each time point's note embeddings in the last ``hours``, weighted by softmax(salience).

    Time points with no embedded notes in the window are dropped.

    A numerically stable softmax subtracts each point's maximum salience, which would require a
    row per (point, note) pair. Instead, saliences are bucketed into wide tiers, and each note is
    weighted relative to its own tier and the next higher one. The first pass finds the tier of
    each point's top note, and the second sums the weights for that tier. Notes more than one
    tier below have weights too small to affect the result at double precision.
    """
    notes = filter_embedded_notes(notes).fillna({"salience": 0.0})
    sort_key = struct((-col("salience")).alias("negated_salience"), "note_id")
    stats_df = with_trailing_aggregates(
        moments,
        notes,
        {"n_notes": count_measure(), "top": min_measure(sort_key)},
        hours,
    )
    matched_df = stats_df.filter(isnotnull("n_notes"))

    salience = col("salience")
    top_salience = -col("top.negated_salience")
    tiers = array_distinct(array(_tier(salience), _tier(salience) + 1))
    mean_agg = build_embedding_mean(notes)
    sums_df = aggregate_window(
        matched_df.withColumn("tier", _tier(top_salience)),
        notes.withColumn("tier", explode(tiers)),
        ["stay_id", "tier"],
        mean_agg.measures(_weight_in_tier(salience)),
        at="t",
        time="charttime",
        before=hours * HOUR,
    )
    return sums_df.select(
        *moments.columns,
        "n_notes",
        mean_agg.result().alias("embedding"),
        col("top.note_id").alias("top_note_id"),
        (_weight_in_tier(top_salience) / col(mean_agg.weight_column)).alias(
            "top_weight"
        ),
    )


def _tier(salience: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return rint(salience / _TIER_WIDTH) + 0.0


def _weight_in_tier(salience: Column) -> Column:
    return exp(salience - col("tier") * _TIER_WIDTH)
