"""Test deleted interpolation against in-memory n-gram counts. All texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from onsetflow.llm.interpolation import maximise_likelihood, score_documents
from onsetflow.llm.jobs import language_model_scores
from tests.llm.corpus import (
    documents,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [0] * (order - 1) + tokenize_words(text) + [1]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_implementation(spark, order):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed % 70, 120) for seed in range(90)),
            generate_text(99, 30_000),
        ]
    )
    held_out_mask = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    scores, weights = score_documents(
        documents(spark, rows),
        col("doc_id") % 4 == 0,
        order,
        block_bytes=4000,
        shard_tokens=5000,
    )

    train_ngrams = [
        g
        for (_, text), is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for g in extract_ngrams(text, order)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(order)
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(order)
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams})

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (vocab_size + 1)
        weight = weights[len(ngram) - 1, context_counts[ngram[:-1]].bit_length()]
        estimate = ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1)
        return weight * estimate + (1 - weight) * compute_probability(ngram[1:])

    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        ngrams = extract_ngrams(text, order)
        unigram_counts = [ngram_counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / (len(train_ngrams) + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(math.log10(compute_probability(ngram)) for ngram in ngrams)
        expected.append(
            (
                doc_id,
                is_held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                len(train_ngrams),
                base_score,
                score,
            )
        )
    assert_rows_equal(collect_sorted_rows(scores), expected)

    context = train_ngrams[5][:-1]
    vocab = {ngram[-1] for ngram in train_ngrams} | {"unknown"}
    assert sum(
        compute_probability((*context, token)) for token in vocab
    ) == pytest.approx(1)


def test_weights_maximise_held_out_likelihood():
    # Three in four events have nonzero probability only under the lower-order model; the rest are
    # nine times as likely under the higher-order estimate.
    weights = maximise_likelihood(
        np.array([2, 2]), np.array([0.0, 9.0]), np.array([3e6, 1e6])
    )
    assert weights[:4] == pytest.approx([0, 0.5, 5 / 32, 5 / 32], abs=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_empty_training_set_produces_zero_scores(spark, rows):
    scores = score_documents(documents(spark, rows), lit(True), order=2).scores
    assert collect_sorted_rows(scores) == [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows)


def test_job_outperforms_baseline_on_held_out_documents(spark, sample):
    held_out = language_model_scores(spark, sample).where("held_out").toPandas()
    assert held_out["score"].sum() > held_out["base_score"].sum()
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8
