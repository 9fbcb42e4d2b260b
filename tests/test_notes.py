"""Test softmax pooling and text encoding. All note texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    JOBS,
    assert_rows_equal,
    at,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.mark.parametrize("offset", [0, 127.5, -128.5, 900, -900, 1e15])
def test_attention_pooling_is_invariant_to_salience_shift(spark, offset):
    common_fields = {"stay_id": 1, "charttime": at("10")}
    notes = [
        {
            **common_fields,
            "note_id": note_id,
            "embedding": [value],
            "salience": offset + salience,
        }
        for note_id, (value, salience) in enumerate(
            [(1, 1), (1, 1), (0, 0), (3e38, -700)]
        )
    ]
    inputs = {
        "notes": table(spark, "notes", notes),
        "prediction_points": table(
            spark, "prediction_points", [{"stay_id": 1, "t": at("10")}]
        ),
    }
    pooled_df = JOBS["note_attention_pooling"](spark, inputs).drop("point_id")
    top_weight = math.e / (2 * math.e + 1)
    assert_rows_equal(
        collect_sorted_rows(pooled_df), [(4, [2 * top_weight], 0, top_weight)]
    )


def test_pretrained_model_does_not_truncate_text(spark, tmp_path):
    texts = [
        "Fever fever, FEVER; " + "cough " * 4,
        "unknown " * 20_000 + "cough",
        "1 + 1",
        "x",
    ]
    write_tables(
        tmp_path,
        notes=[
            {"note_id": note_id, "text": text} for note_id, text in enumerate(texts)
        ],
        word_vectors=[
            {"word": "fever", "vector": [1, 0]},
            {"word": "cough", "vector": [0, 1]},
        ],
    )
    encoded_df = JOBS["note_text_encoding"](spark, tmp_path)
    assert collect_sorted_rows(
        encoded_df, "note_id", "n_words", "n_known_words", "embedding"
    ) == [
        (0, 7, 7, pytest.approx([0.6, 0.8])),
        (1, 20_001, 1, [0, 1]),
        (2, 0, 0, None),
        (3, 1, 0, None),
    ]


def test_high_dimensional_embeddings_are_not_truncated(spark):
    vectors = np.random.default_rng(0).integers(9, size=(2, 768)).astype(float)
    common_fields = {"stay_id": 1, "charttime": at("10"), "text": "a b"}
    notes = [
        {**common_fields, "note_id": n, "embedding": list(v)}
        for n, v in enumerate(vectors)
    ]
    word_vectors = [{"word": word, "vector": list(v)} for word, v in zip("ab", vectors)]
    records = {"notes": notes, "word_vectors": word_vectors}
    inputs = {name: table(spark, name, rows) for name, rows in records.items()}
    mean = vectors.mean(axis=0)
    assert JOBS["note_mean_pooling"](spark, inputs).first().embedding == pytest.approx(
        mean
    )
    encoded_row = JOBS["note_text_encoding"](spark, inputs).first()
    assert encoded_row.embedding == pytest.approx(mean / np.linalg.norm(mean))


@pytest.mark.parametrize("lengths", [(2, 3), (3, 2)])
def test_rejects_mismatched_embedding_dimensions(spark, lengths):
    notes = [
        {"stay_id": n, "charttime": at("10"), "embedding": [1.0] * n} for n in lengths
    ]
    with pytest.raises(PySparkException, match="every embedding must have"):
        JOBS["note_mean_pooling"](
            spark, {"notes": table(spark, "notes", notes)}
        ).collect()


def test_every_note_is_encoded_once(spark, awkward):
    encoded_rows = JOBS["note_text_encoding"](spark, awkward).collect()
    assert sorted(row.note_id for row in encoded_rows) == list(range(500))
    for row in encoded_rows:
        norm = None if row.embedding is None else np.linalg.norm(row.embedding)
        assert norm == (pytest.approx(1) if row.n_known_words else None)
