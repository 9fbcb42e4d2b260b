"""Per-group probability calibration with Platt scaling and isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log1p, when

from onsetflow.functions.numeric import clip, logit, sigmoid
from onsetflow.models.newton import STEP_TOLERANCE, MAX_PASSES
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ordered import with_range_buckets
from onsetflow.operators.ranking import score_tallies
from onsetflow.sources.scratch import materialize

# Scores of exactly 0 and 1 have no finite log odds.
_SCORE_RANGE = (0.000001, 0.999999)


def fit_platt_scaling(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a Platt scaling ``intercept`` and ``slope`` on the scores' log odds for each group.

    A standard normal prior on both parameters keeps them finite when a group has a single class
    or score. Each group's fit is a DataFrame row and all groups share each Newton pass, so this
    scales to any number of groups.
    """
    counts_df = materialize(
        score_tallies(scored_df, keys).select(
            *keys,
            logit(clip("score", *_SCORE_RANGE)).alias("x"),
            (col("positives") + col("negatives")).alias("n"),
            "positives",
        )
    )
    initial_params = dict.fromkeys(
        ["intercept", "slope", "good_intercept", "good_slope"], lit(0.0)
    )
    fits_df = counts_df.groupBy(*keys).agg(F.sum("n").alias("n_rows"))
    fits_df = fits_df.withColumns(
        initial_params | {"good_loss": lit(np.inf), "done": lit(False)}
    )
    for _ in range(MAX_PASSES):
        updated_df = _newton_step(counts_df, fits_df.where(~col("done")), keys)
        fits_df = materialize(fits_df.where("done").unionByName(updated_df))
        if not fits_df.where(~col("done")).count():
            return fits_df.select(*keys, "n_rows", "intercept", "slope")
    raise RuntimeError(f"no convergence in {MAX_PASSES} passes")


def _newton_step(
    counts_df: DataFrame, fits_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Take a Newton step per fit, or backtrack by halving the last step if the loss increased."""
    x = col("x")
    n = col("n")
    positives = col("positives")
    a, b = col("intercept"), col("slope")
    log_odds = a + b * x
    risk = sigmoid(log_odds)
    log_partition = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    error = n * risk - positives
    curvature = n * risk * (1 - risk)

    loss = F.sum(n * log_partition - positives * log_odds) + (a * a + b * b) / 2
    grad_a = F.sum(error) + a
    grad_b = F.sum(error * x) + b
    h_aa = F.sum(curvature) + 1
    h_ab = F.sum(curvature * x)
    h_bb = F.sum(curvature * x * x) + 1
    determinant = h_aa * h_bb - h_ab * h_ab
    steps_df = (
        lookup_join(counts_df, fits_df, keys, "inner")
        .groupBy(*fits_df.columns)
        .agg(
            loss.alias("loss"),
            ((h_ab * grad_b - h_bb * grad_a) / determinant).alias("intercept_step"),
            ((h_ab * grad_a - h_aa * grad_b) / determinant).alias("slope_step"),
        )
    )
    is_accepted = col("loss") <= col("good_loss") * (1 + 1e-9)
    updates = {
        "good_loss": least("loss", "good_loss"),
        "done": is_accepted
        & (greatest(F.abs("intercept_step"), F.abs("slope_step")) < STEP_TOLERANCE),
    }
    for name in ("intercept", "slope"):
        current, best = col(name), col(f"good_{name}")
        updates[name] = when(is_accepted, current + col(f"{name}_step")).otherwise(
            (best + current) / 2
        )
        updates[f"good_{name}"] = when(is_accepted, current).otherwise(best)
    return steps_df.withColumns(updates).select(*fits_df.columns)


def fit_isotonic_blocks(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression per group and return the score blocks that share a ``rate``.

    Pooling adjacent violators gives the same result in any order, so range buckets of scores are
    pooled in parallel and only the resulting blocks are merged in one task. These have strictly
    increasing rates, which limits their number to about the cube root of a bucket's row count.
    """
    blocks = score_tallies(scored_df, keys).select(
        *keys,
        col("score").alias("score_low"),
        col("score").alias("score_high"),
        (col("positives") + col("negatives")).alias("n_rows"),
        col("positives").alias("n_positive"),
        lit(0).alias("block_no"),
    )
    bucketed_df = with_range_buckets(blocks, "slice", [*keys, "score_low"])
    pooled_df = bucketed_df.groupBy(*keys, "slice").applyInPandas(
        _pool_adjacent_violators, bucketed_df.schema
    )
    return (
        pooled_df.groupBy(*keys)
        .applyInPandas(_pool_adjacent_violators, bucketed_df.schema)
        .select(*keys, "block_no", "score_low", "score_high", "n_rows", "n_positive")
        .withColumn("rate", col("n_positive") / col("n_rows"))
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until rates strictly increase, using exact integer comparisons."""
    blocks = blocks.sort_values("score_low", ignore_index=True)
    sizes = blocks["n_rows"].to_numpy()
    positives = blocks["n_positive"].to_numpy()
    # A rate cannot increase from 1 or to 0, so most single-score blocks merge before the loop.
    starts = np.flatnonzero(
        np.append(True, (positives < sizes)[:-1] & (positives > 0)[1:])
    )
    sums = (np.add.reduceat(counts, starts).tolist() for counts in (sizes, positives))
    stack: list[tuple[int, int, int]] = []
    for start, row_count, positive_count in zip(starts.tolist(), *sums):
        while stack and stack[-1][2] * row_count >= positive_count * stack[-1][1]:
            start, prev_rows, prev_positives = stack.pop()
            row_count = row_count + prev_rows
            positive_count = positive_count + prev_positives
        stack.append((start, row_count, positive_count))
    start_indices, n_rows, n_positive = map(np.array, zip(*stack))
    end_indices = np.append(start_indices[1:], len(blocks)) - 1
    return blocks.iloc[start_indices].assign(
        block_no=range(1, len(stack) + 1),
        score_high=blocks["score_high"].to_numpy()[end_indices],
        n_rows=n_rows,
        n_positive=n_positive,
    )
