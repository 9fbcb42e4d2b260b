"""Tests for Kneser-Ney perplexity and the quality filter. All texts are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from onsetflow.llm.jobs import quality_verdicts
from onsetflow.llm.kneser_ney import (
    OPEN_VOCABULARY_SIZE,
    fit_kneser_ney,
    modified_discounts,
    compute_perplexities,
)
from onsetflow.llm.quality import QualityRule, classify_quality, filter_quality
from tests.llm.corpus import (
    documents,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [("<s>", -1)] * (order - 1)
    for word in tokenize_words(text):
        tokens.append(
            (word, tokens[-1][1] + 1 if tokens and tokens[-1][0] == word else 0)
        )
    tokens.append(("</s>", -1))
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts: list[str], order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    ngram_discounts = defaultdict(float)
    context_totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram_counts in counts.values():
        counts_of_counts = Counter(ngram_counts.values())
        discounts = modified_discounts(
            *(counts_of_counts[count] for count in range(1, 5))
        )
        for ngram, count in ngram_counts.items():
            ngram_discounts[ngram] = discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += ngram_discounts[ngram]

    def probability(ngram: tuple) -> float:
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / OPEN_VOCABULARY_SIZE
        )
        if not context_totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = counts[len(ngram)][ngram] - ngram_discounts[ngram]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * lower_order_prob
        ) / context_totals[ngram[:-1]]

    return probability


def test_modified_discounts_from_counts_of_counts():
    assert modified_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))


@pytest.mark.parametrize("order", [1, 3])
def test_perplexities_match_reference_model(spark, order):
    training_texts = [generate_text(seed, 150) for seed in range(40)] + [
        "",
        "ka ka ka to",
        generate_text(0, 90),
    ]
    rows = with_edge_case_rows(
        [
            training_texts[1],
            "ka " * 50,
            generate_text(100, 30_000),
            generate_text(101, 40, "bb"),
        ]
    )
    probability = build_reference_model(training_texts, order)
    expected = []
    for doc_id, text in set(rows):
        log_probs = [
            math.log(probability(ngram)) for ngram in extract_ngrams(text, order)
        ]
        expected.append((doc_id or 0, len(log_probs), math.exp(-np.mean(log_probs))))
    model = fit_kneser_ney(documents(spark, list(enumerate(training_texts))), order)
    for max_hot in (0, 100, 1 << 20):
        actual_df = compute_perplexities(documents(spark, rows), model, max_hot)
        assert_rows_equal(
            collect_sorted_rows(actual_df, "_id", "n_tokens", "perplexity"), expected
        )


def test_filter_drops_low_quality_text_and_keeps_prose_in_every_language(spark):
    rows = [(n, generate_text(n, 150), "aa") for n in range(100)]
    rows += [(n, generate_text(n, 150, "bb"), "bb") for n in range(100, 110)]
    rows += [(n, generate_text(n, 150, "cc"), None) for n in range(200, 210)]
    rows += [
        rows[0],
        (None, generate_text(300, 150), "aa"),
        (301, generate_text(301, 30_000), "aa"),
    ]
    low_quality_texts = [
        None,
        " ",
        "ka " * 150,
        generate_text(400, 150).replace(" ", "$$$ "),
    ]
    docs_df = documents(
        spark, rows + [(-1, text, "aa") for text in low_quality_texts], "lang string"
    )
    trusted_ids_df = make_dataframe(
        spark, [(n,) for n in [*range(103), 0, None, 5000]], "doc_id long"
    )
    filtered_df = filter_quality(
        docs_df, trusted_ids_df, QualityRule(max_training_docs=50)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(collect_sorted_rows(filtered_df, "doc_id", "text", "lang"), rows)


@pytest.mark.parametrize("texts", [[], ["equally", "unknown words"]])
def test_keeps_all_tied_documents_without_training_data(spark, texts):
    docs_df = documents(spark, [(1, text, "aa") for text in texts], "lang string")
    classified_df = classify_quality(
        docs_df, make_dataframe(spark, [], "doc_id long"), QualityRule(1, tolerance=1)
    )
    assert collect_sorted_rows(classified_df, "keep") == [(True,)] * len(texts)


def test_quality_job_matches_labels_on_held_out_documents(spark, sample):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(sample / "labels.parquet"), "doc_id", "quality"
        )
    )
    held_out_rows = [
        row for row in quality_verdicts(spark, sample).collect() if not row.trained_on
    ]
    assert (
        np.mean([row.keep for row in held_out_rows if labels.get(row.doc_id) == 1])
        >= 0.98
    )
    assert (
        np.mean([row.keep for row in held_out_rows if labels.get(row.doc_id) == 0])
        <= 0.1
    )
