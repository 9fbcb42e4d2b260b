"""Cluster bootstrap confidence intervals for the AUROC of rows correlated within clusters.

Whole clusters are resampled. The Poisson bootstrap draws an independent weight for each cluster
and resample, so all resamples are computed in one pass. The weights are derived from a hash of
the cluster and resample, which makes them deterministic across reruns and task retries.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    percentile,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from onsetflow.functions.numeric import clip
from onsetflow.operators.joins import lookup_join
from onsetflow.operators.ranking import auroc, ranked_tallies
from onsetflow.sources.scratch import materialize

# Resamples rank scores by bin. A bin with several scores holds at most about 1% of a class.
_NUM_SCORE_BINS = 256
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def auroc_interval(
    scored_df: DataFrame,
    keys: Sequence[str],
    cluster_col: str,
    n_resamples: int = 500,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's ``n_clusters``, exact ``auroc`` and bounds ``ci_low`` and ``ci_high``."""
    ranked_df = materialize(ranked_tallies(scored_df, keys))
    group_stats_df = ranked_df.groupBy(*keys).agg(
        auroc().alias("auroc"),
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    )
    bins_df = lookup_join(ranked_df, group_stats_df, keys).select(
        *keys, "score", _score_bin().alias("band")
    )
    cell_counts_df = (
        lookup_join(scored_df, bins_df, [*keys, "score"], "inner")
        .groupBy(
            xxhash64(*keys).alias("group"),
            xxhash64(cluster_col).alias("cluster"),
            (col("band") * 2 + col("label")).alias("cell"),
        )
        .count()
    )
    is_original = col("resample") == 0
    estimate = col("estimate")
    tail = (1 - confidence) / 2
    bounds_df = (
        _resampled_aurocs(cell_counts_df, n_resamples)
        .groupBy("group")
        .agg(
            F.max(when(is_original, estimate)).alias("banded"),
            percentile(when(~is_original, estimate), [tail, 1 - tail]).alias("bounds"),
        )
    )
    # Binning biases the original sample and its resamples alike, so subtract that bias.
    ci_low, ci_high = (
        clip(col("auroc") + zeroifnull(col("bounds")[i] - col("banded")), 0.0, 1.0)
        for i in (0, 1)
    )
    cluster_counts_df = scored_df.groupBy(*keys).agg(
        count_distinct(cluster_col).alias("n_clusters")
    )
    return (
        lookup_join(cluster_counts_df, group_stats_df, keys)
        .join(bounds_df, xxhash64(*keys) == col("group"), "left")
        .select(
            *keys,
            "n_clusters",
            "auroc",
            ci_low.alias("ci_low"),
            ci_high.alias("ci_high"),
        )
    )


def _score_bin() -> Column:
    """Return a ranked score's bin, from 0 for the highest scores, weighting both classes equally."""

    def fraction_above(cumulative_col: str, count_col: str, total_col: str) -> Column:
        return zeroifnull(
            try_divide(col(cumulative_col) - col(count_col) / 2, total_col)
        )

    positive_fraction = fraction_above("true_positives", "positives", "n_positive")
    negative_fraction = fraction_above("false_positives", "negatives", "n_negative")
    return floor((positive_fraction + negative_fraction) / 2 * _NUM_SCORE_BINS)


def _resampled_aurocs(cell_counts_df: DataFrame, n_resamples: int) -> DataFrame:
    """Compute an AUROC ``estimate`` per group and resample from cluster counts by bin and label."""

    def repartition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
        return df.repartition(*columns).sortWithinPartitions(*columns)

    partial_histograms_df = repartition_and_sort(
        cell_counts_df, "group", "cluster"
    ).mapInPandas(
        lambda batches: _resampled_histograms(batches, n_resamples),
        "group long, resample int, histogram array<double>",
    )
    return repartition_and_sort(partial_histograms_df, "group", "resample").mapInPandas(
        _histogram_aurocs, "group long, resample int, estimate double"
    )


def _poisson_weights(cluster_hashes: np.ndarray, n_resamples: int) -> np.ndarray:
    """Return a Poisson weight per resample and cluster hash. Resample 0 is the original sample."""
    offsets = np.arange(n_resamples + 1, dtype=np.uint64)[:, None] * np.uint64(
        0x9E3779B97F4A7C15
    )
    # The SplitMix64 generator, seeded per cluster.
    bits = cluster_hashes.view(np.uint64)[None, :] + offsets
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    weights = np.searchsorted(_POISSON_CDF, bits / 2.0**64).astype(np.float64)
    weights[0] = 1
    return weights


def _resampled_histograms(
    batches: Iterator[pd.DataFrame], n_resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield a partial histogram per group and resample. The partition must be sorted by group."""

    def iter_weighted_counts() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for group, group_pdf in batch.groupby("group", sort=False):
                cluster_indices, cluster_hashes = pd.factorize(
                    group_pdf["cluster"].to_numpy()
                )
                counts = np.zeros((len(cluster_hashes), 2 * _NUM_SCORE_BINS))
                counts[cluster_indices, group_pdf["cell"].to_numpy()] = group_pdf[
                    "count"
                ].to_numpy()
                yield group, _poisson_weights(cluster_hashes, n_resamples) @ counts

    for group, partials in groupby(iter_weighted_counts(), key=itemgetter(0)):
        histograms = sum(partial for _, partial in partials)
        yield pd.DataFrame(
            {
                "group": group,
                "resample": range(n_resamples + 1),
                "histogram": list(histograms),
            }
        )


def _histogram_aurocs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute AUROCs from summed partial histograms, skipping resamples that lack a class."""
    rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    estimates = []
    for (group, resample), partials in groupby(rows, key=itemgetter(0, 1)):
        negatives, positives = (
            sum(partial.histogram for partial in partials).reshape(_NUM_SCORE_BINS, 2).T
        )
        if n_pairs := negatives.sum() * positives.sum():
            n_concordant = negatives @ (positives.cumsum() - positives / 2)
            estimates.append((group, resample, n_concordant / n_pairs))
    yield pd.DataFrame(estimates, columns=["group", "resample", "estimate"])
