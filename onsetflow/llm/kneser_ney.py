"""A word n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is a table, estimated by joining n-gram counts and partitioned by n-gram hash. It is
stored in additive form: each n-gram has a *weight*, and a text's log-probability is the sum of its
n-gram weights plus a constant per token. A weight combines the n-gram's log-probability gain over
backing off with its log backoff weight as a context, so scoring needs only one join and one sum.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    zeroifnull,
)

from onsetflow.llm import arrays
from onsetflow.llm.bloom import build_bloom_filter, may_contain
from onsetflow.llm.documents import KEY, KEY_FIELDS, key_columns, text_bytes
from onsetflow.llm.words import (
    add_boundary_tokens,
    ngram_hashes,
    positions_after,
    mix64,
    split_words,
)
from onsetflow.llm.workspace import Workspace
from onsetflow.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# The unigram backoff mass is distributed uniformly over a vocabulary of this size.
OPEN_VOCABULARY_SIZE = 1 << 24

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_FILTER_SLOT_BITS = 20


@dataclass(frozen=True, eq=False)
class KneserNeyModel:
    """A fitted model. ``weights`` (``gram``, ``weight``, ``occurrences``) can be persisted."""

    order: int
    weights: DataFrame
    token_weight: (
        float  # log-probability of an out-of-vocabulary word in an unseen context
    )


def fit_kneser_ney(reference_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit the model on the ``text`` column of ``reference_docs``.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Consecutive repeats of a word get a distinct token for each position in the run, so repetition
    is scored as being as unlikely as it is in the reference corpus.
    """
    ngram_orders = range(1, order + 1)
    schema = ", ".join(f"gram{n} long, context{n} long" for n in ngram_orders)
    texts = reference_docs.select(text_bytes().alias("text"))
    with Workspace(reference_docs.sparkSession) as workspace:
        # Counting the rows of the previous level gives raw counts for the highest order, and
        # continuation counts (distinct preceding words) for lower orders.
        ngrams = texts.mapInArrow(partial(_extract_ngrams, order=order), schema)
        ngrams, counts = ngrams.withColumn("occurrences", lit(1)), {}
        for n in reversed(ngram_orders):
            lower_order_cols = [
                f"{name}{m}" for m in range(1, n) for name in ("gram", "context")
            ]
            ngrams = counts[n] = workspace.table(
                ngrams.groupBy(f"gram{n}").agg(
                    F.count("*").alias("count"),
                    F.sum("occurrences").alias("occurrences"),
                    *(
                        F.min(name).alias(name)
                        for name in [f"context{n}", *lower_order_cols]
                    ),
                )
            )

        prev_level, weight_dfs = None, []
        for n, discount in _estimate_discounts(counts).items():
            gram_col, context_col = f"gram{n}", f"context{n}"
            contexts = workspace.table(
                counts[n]
                .groupBy(context_col)
                .agg(
                    F.sum("count").alias("total"),
                    (F.sum(discount) / F.sum("count")).alias("backoff"),
                    F.sum("occurrences").alias("occurrences"),
                )
            )
            level = counts[n].join(contexts.drop("occurrences"), context_col)
            if prev_level is None:
                level = level.withColumn("probability", lit(1 / OPEN_VOCABULARY_SIZE))
            else:
                level = level.join(
                    prev_level.select(f"gram{n - 1}", "probability"), f"gram{n - 1}"
                )
            discounted_prob = (col("count") - discount) / col("total")
            backoff_prob = col("backoff") * col("probability")
            prev_level = workspace.table(
                level.select(
                    gram_col,
                    (discounted_prob + backoff_prob).alias("probability"),
                    log1p(discounted_prob / backoff_prob).alias("weight"),
                    "occurrences",
                )
            )
            weight_dfs.append(prev_level.select(gram_col, "weight", "occurrences"))
            if n == 1:
                unigram_backoff = contexts.agg(F.max("backoff")).first()[0] or 1.0
            else:
                weight_dfs.append(
                    contexts.select(context_col, log("backoff"), "occurrences")
                )

        weights = (
            reduce(DataFrame.union, weight_dfs)
            .toDF("gram", "weight", "occurrences")
            .groupBy("gram")
            .agg(
                F.sum("weight").alias("weight"),
                F.max("occurrences").alias("occurrences"),
            )
        )
        return KneserNeyModel(
            order,
            workspace.result(weights),
            math.log(unigram_backoff / OPEN_VOCABULARY_SIZE),
        )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, max_hot: int = 1 << 20, num_passes: int = 2
) -> DataFrame:
    """Return ``KEY``, ``n_tokens`` and full-text ``perplexity`` for each distinct document.

    Frequent n-grams would skew the join, so up to ``max_hot`` of these hot keys are broadcast and
    summed map-side. The rest are joined with the model after a fixed-size Bloom filter drops those
    known to be absent, which have zero weight. The join runs in ``num_passes`` passes, so only one
    pass's n-grams are on disk at a time. None of these optimizations affects the result.
    """
    order = model.order
    is_hot = _is_hot_ngram(model.weights, max_hot)
    hot_table = (
        model.weights.filter(is_hot).select("gram", "weight").toArrow().sort_by("gram")
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            hot_table["gram"].to_numpy(),
            hot_table["weight"].to_numpy(),
            build_bloom_filter(model.weights, "gram", _FILTER_SLOT_BITS),
        )
    )

    def generate_postings(batches: Batches) -> Batches:
        hot_grams, hot_weights, bloom = broadcast_lookup.value
        for batch in arrays.split_batches(batches):
            tokens, offsets = _tokenize(batch["text"], order)
            # Include the last start token, since it is the context of the first word.
            n_skipped = max(order - 2, 0)
            ends = positions_after(offsets, n_skipped)
            grams = np.concatenate(
                [hashes[ends] for hashes in ngram_hashes(tokens, order)]
            )
            rows = np.tile(
                np.repeat(np.arange(len(batch)), np.diff(offsets) - n_skipped), order
            )
            maybe_present = may_contain(bloom, grams)
            grams = grams[maybe_present].view(np.int64)
            rows = rows[maybe_present]

            encoded = pa.array(grams).dictionary_encode()
            gram_indices = encoded.indices.to_numpy()
            found, hot_indices = arrays.find(hot_grams, encoded.dictionary.to_numpy())
            weights = np.zeros(len(found))
            weights[found] = hot_weights[hot_indices]
            hot_sums = np.bincount(rows, weights[gram_indices], len(batch)).astype(
                np.float64
            )
            is_cold = ~found[gram_indices]
            n_tokens = np.diff(offsets) - order + 1
            # Each document's summary row uses the document hash as its join key, which is
            # uniformly distributed and matches no n-gram.
            yield _posting_batch(
                batch, np.arange(len(batch)), batch["_hash"], n_tokens, hot_sums
            )
            zeros = np.zeros(is_cold.sum())
            yield _posting_batch(
                batch, rows[is_cold], grams[is_cold], zeros.astype(np.int64), zeros
            )

    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    mean_weight = F.sum(col("hot") + zeroifnull("weight")) / F.sum("n_tokens")
    perplexity = exp(-model.token_weight - mean_weight).alias("perplexity")

    def score_pass(pass_index: int) -> DataFrame:
        return (
            texts.filter(pmod("_hash", lit(num_passes)) == pass_index)
            .mapInArrow(
                generate_postings, f"{KEY_FIELDS}, gram long, n_tokens long, hot double"
            )
            .join(model.weights.filter(~is_hot), "gram", "left")
            .groupBy(*KEY)
            .agg(F.max("n_tokens").alias("n_tokens"), perplexity)
        )

    with Workspace(docs.sparkSession) as workspace:
        return materialize(
            reduce(
                DataFrame.union,
                [workspace.table(score_pass(n)) for n in range(num_passes)],
            )
        )


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    run_positions = arrays.positions_in_row(
        arrays.runs(words.codes, arrays.offsets_to_row_indices(words.offsets))
    )
    tokens = words.hashes() + mix64(run_positions.astype(np.uint64))
    return add_boundary_tokens(tokens, words.offsets, order - 1)


def _extract_ngrams(batches: Batches, order: int) -> Batches:
    """Yield hashes of the n-gram ending at each token and of its context, for every order."""
    for batch in arrays.split_batches(batches):
        tokens, offsets = _tokenize(batch["text"], order)
        ends = positions_after(offsets, order - 1)
        grams = [np.zeros_like(tokens), *ngram_hashes(tokens, order)]
        columns = {}
        for n in range(1, order + 1):
            columns[f"gram{n}"] = grams[n][ends].view(np.int64)
            columns[f"context{n}"] = grams[n - 1][ends - 1].view(np.int64)
        yield pa.record_batch(columns)


def modified_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Compute discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _estimate_discounts(counts: dict[int, DataFrame]) -> dict[int, Column]:
    """Map each n-gram order, lowest first, to the discount expression for a row's ``count``."""
    levels = (
        level.select(lit(n).alias("length"), "count") for n, level in counts.items()
    )
    rare_ngrams = reduce(DataFrame.union, levels).filter(col("count") <= 4)
    rows = rare_ngrams.groupBy("length", "count").agg(F.count("*")).collect()
    count_of_counts = {(length, count): n_grams for length, count, n_grams in rows}
    return {
        n: element_at(
            lit(
                list(
                    modified_discounts(
                        *(count_of_counts.get((n, count), 0) for count in range(1, 5))
                    )
                )
            ),
            least("count", lit(3)).cast("int"),
        )
        for n in sorted(counts)
    }


def _is_hot_ngram(weights: DataFrame, limit: int) -> Column:
    """Return a predicate for up to ``limit`` of the most frequent n-grams seen at least twice."""
    frequency_tier = floor(log2("occurrences") * 4)
    tier_counts = weights.groupBy(frequency_tier.alias("tier")).count().collect()
    for tier, n_grams in sorted(tier_counts, reverse=True):
        limit -= n_grams
        if limit < 0:
            return frequency_tier > tier
    return frequency_tier > 0


def _posting_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, *columns
) -> pa.RecordBatch:
    keys = [batch[name].take(row_indices) for name in KEY]
    return pa.record_batch([*keys, *columns], [*KEY, "gram", "n_tokens", "hot"])
