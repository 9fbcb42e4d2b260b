"""Score documents with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

    P(w | h) = weight(h) * count(h w) / count(h) + (1 - weight(h)) * P(w | h without its first word)

The base case is a uniform distribution over the vocabulary plus one unknown token. Contexts are
grouped into power-of-two buckets by count, with one weight per bucket. The weights are fitted by
expectation-maximisation (EM), lowest order first, on a 10% split of the training documents that is
excluded from the counts (the deleted split). Scoring uses the counts from all training documents.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    get,
    lit,
    log,
    nullif,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from onsetflow.llm.documents import text_bytes
from onsetflow.llm.gram_counts import (
    CorpusStats,
    DocumentRole,
    count_ngrams,
    iter_blocks,
    token_counts,
)
from onsetflow.llm.workspace import Workspace

Batches = Iterator[pa.RecordBatch]

_NUM_BUCKETS = 64
_RATIO_STEPS = 32
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


class ScoredCorpus(NamedTuple):
    scores: DataFrame
    weights: (
        np.ndarray
    )  # indexed by [n-gram length - 1, bit length of the context count]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 1 << 20,
) -> ScoredCorpus:
    """Train on rows where ``held_out`` is false or null, then score the full text of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are
    identified by 64-bit hashes. Each output row has ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``train_tokens`` (training corpus size), ``score`` (log10
    probability) and ``base_score`` (log10 probability under an add-one unigram baseline).

    Null or empty text yields a single end token. Duplicate rows are counted and scored separately.
    IDs may be null or non-unique. With no training rows, every token is unknown and all scores
    are 0. Other columns are ignored. ``block_bytes`` and ``shard_tokens`` only affect performance.
    """
    is_deleted = pmod(xxhash64(text_bytes()), lit(10)) == 0
    role = when(held_out, int(DocumentRole.SCORED)).when(
        is_deleted, int(DocumentRole.DELETED)
    )
    docs_with_role = docs.select(
        col("doc_id").cast("long"),
        role.otherwise(int(DocumentRole.RETAINED)).alias("role"),
        text_bytes().alias("text"),
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks, train_stats, retained_stats = count_ngrams(
            workspace, docs_with_role, order, block_bytes, shard_tokens
        )
        events = blocks.filter(col("role") == int(DocumentRole.DELETED)).mapInArrow(
            partial(_estimate_deleted_tokens, order=order, retained=retained_stats),
            ", ".join(f"bucket{n} tinyint, estimate{n} float" for n in range(order)),
        )
        weights = _fit_weights(
            workspace.table(events), order, 1 / (retained_stats.distinct_tokens + 1)
        )
        scores = blocks.mapInArrow(
            partial(_score_blocks, weights=weights, corpus=train_stats), _SCORE_SCHEMA
        )
        return ScoredCorpus(workspace.result(scores), weights)


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Fit per-bucket interpolation weights by EM from estimate-to-fallback likelihood ``ratios``.

    One pseudocount per mixture component keeps the weights away from 0 and 1. Empty buckets are
    forward-filled from the previous bucket, and unseen contexts have weight 0.
    """
    bucket_counts = np.bincount(buckets, counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    prev_weights = 0.0
    while np.abs(weights - prev_weights).max() > tolerance:
        prev_weights = weights
        event_weights = weights[buckets]
        responsibility = (
            event_weights * ratios / (event_weights * ratios + 1 - event_weights)
        )
        weights = (np.bincount(buckets, counts * responsibility, _NUM_BUCKETS) + 1) / (
            bucket_counts + 2
        )
    weights = weights[
        np.maximum.accumulate(np.where(bucket_counts > 0, np.arange(_NUM_BUCKETS), 1))
    ]
    weights[0] = 0.0
    return weights


def _max_likelihood_estimates(
    counts: np.ndarray, context_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context-count buckets and the maximum-likelihood estimates."""
    return np.frexp(context_counts)[1], counts / np.maximum(context_counts, 1)


def _estimate_deleted_tokens(
    batches: Batches, order: int, retained: CorpusStats
) -> Batches:
    """Estimate deleted-split token probabilities at each n-gram length from the retained counts."""
    for block in iter_blocks(batches):
        columns = {}
        for n, counts in enumerate(token_counts(block, order, retained, "retained")[1]):
            buckets, estimates = _max_likelihood_estimates(*counts)
            columns[f"bucket{n}"] = buckets.astype(np.int8)
            columns[f"estimate{n}"] = estimates.astype(np.float32)
        yield pa.record_batch(columns)


def _fit_weights(events: DataFrame, order: int, uniform_prob: float) -> np.ndarray:
    """Fit the interpolation weights for each n-gram length from a likelihood-ratio histogram.

    An event affects a weight only through the ratio of the two interpolated probabilities. One pass
    per length therefore aggregates the events into fine log-scale bins of that ratio, and EM runs
    on the histogram, whose size is independent of the corpus size.
    """
    weights, fallback = [], lit(uniform_prob)
    for n in range(order):
        bucket = col(f"bucket{n}").cast("int")
        estimate = col(f"estimate{n}").cast("double")
        ratio_bin = F.round(log(nullif(estimate, lit(0.0)) / fallback) * _RATIO_STEPS)
        ratio = zeroifnull(exp(ratio_bin / _RATIO_STEPS))
        histogram = events.filter(bucket > 0).groupBy(bucket, ratio).count().toArrow()
        weights.append(
            maximise_likelihood(*(column.to_numpy() for column in histogram.columns))
        )
        weight = get(lit(weights[-1].tolist()), bucket)
        fallback = weight * estimate + (1 - weight) * fallback
    return np.array(weights)


def _score_blocks(
    batches: Batches, weights: np.ndarray, corpus: CorpusStats
) -> Batches:
    for block in iter_blocks(batches):
        offsets, counts_by_length = token_counts(block, len(weights), corpus, "totals")
        probabilities = 1 / (corpus.distinct_tokens + 1)
        for bucket_weights, counts in zip(weights, counts_by_length):
            buckets, estimates = _max_likelihood_estimates(*counts)
            probabilities += bucket_weights[buckets] * (estimates - probabilities)
        unigram_counts = counts_by_length[0][0]
        doc_starts = offsets[:-1]
        baseline_probs = (unigram_counts + 1) / (
            corpus.tokens + corpus.distinct_tokens + 1
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "held_out": np.full(
                    len(doc_starts), block["role"] == DocumentRole.SCORED
                ),
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    unigram_counts > 0, doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), corpus.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
                "score": np.add.reduceat(np.log10(probabilities), doc_starts),
            }
        )
