"""Test language identification on held-out texts. All languages are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from onsetflow.llm.jobs import language_predictions
from onsetflow.llm.language_id import (
    fit_language_models,
    ngram_probabilities,
    identify_languages,
    kneser_ney_levels,
)
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang) for lang in LANGUAGES for n in range(300)
    ]
    rows += [
        rows[0],
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "unlabelled", None),
        (3, "42", "cc"),
    ]
    return fit_language_models(documents(spark, rows, "lang string"))


@pytest.mark.parametrize("context", [(3, 4), (9, 4), (9, 9)])
def test_probabilities_sum_to_one_for_any_context(context):
    text = np.random.default_rng(0).integers(3, 8, 200, dtype=np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(text, 3)
    levels = kneser_ney_levels(*np.unique(windows, axis=0, return_counts=True))
    ngrams = np.array(
        [(*context, code_point) for code_point in range(0x10000)], np.uint32
    )
    assert ngram_probabilities(ngrams, [levels]).sum() == pytest.approx(1)


def test_lower_orders_use_continuation_counts():
    ngrams = np.array([(1, 7), (1, 8), (2, 8), (3, 8)], np.uint32)
    levels = kneser_ney_levels(ngrams, np.array([100, 1, 1, 1]))
    one_context_prob, three_context_prob = ngram_probabilities(
        np.uint32([(9, 7), (9, 8)]), [levels]
    )[0]
    assert three_context_prob > one_context_prob


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, models):
    expected = {generate_text(999, 8, lang): lang for lang in LANGUAGES}
    expected |= {
        f"{generate_text(1, 20_000, 'bb')} {generate_text(2, 300_000, 'aa')}": "aa"
    }
    expected |= {generate_text(998, 30, "cc").upper(): "cc"} | dict.fromkeys(
        [None, "", "1 + 1 😀"], "und"
    )
    docs = documents(
        spark, [(None, text, "wrong") for text in expected] * 2, "lang string"
    )
    predictions = identify_languages(docs, models).collect()
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        assert row.lang_pred == expected[row.text] and row["_result"] == "extra"
        assert (
            (row.score == 0 and row.rejected)
            if row.lang_pred == "und"
            else row.score > 0.99
        )


def test_rejects_only_unknown_languages(spark, models):
    rows = [(n, generate_text(1000 + n, 200)) for n in range(50)] + [
        (-1, "the quick brown fox jumps")
    ]
    predictions = identify_languages(documents(spark, rows), models)
    assert collect_sorted_rows(predictions.filter("rejected"), "doc_id") == [(-1,)]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same text", "y"), (2, "same text", "x")], "lang string"
    )
    predictions = identify_languages(docs, fit_language_models(docs))
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("x", 0.5)] * 2


def test_handles_empty_training_set_and_empty_input(spark, models):
    empty_docs = documents(spark, [], "lang string")
    untrained_predictions = identify_languages(
        documents(spark, [(1, "text")]), fit_language_models(empty_docs)
    )
    assert collect_sorted_rows(untrained_predictions, "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert identify_languages(empty_docs, models).collect() == []


def test_job_meets_accuracy_target_on_held_out_documents(spark, sample):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(sample / "documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = language_predictions(spark, sample).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.25 < len(is_correct) / len(labels) < 0.42
    )
    assert np.mean(is_correct) >= 0.98
