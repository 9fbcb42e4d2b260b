"""Tests for the pipeline stages, the temporary workspace and the CLI. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from onsetflow.llm.__main__ import main
from onsetflow.llm.packing import default_tokenizer
from onsetflow.llm.workspace import Workspace
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

FIRST = generate_text(0, 150)
TWICE = generate_text(9000, 60)
ITEM = generate_text(9002, 60)
# The lang, source and n_chars columns are null in every row.
EDGE_CASE_ROWS = [
    (*row, None, None, None)
    for row in with_edge_case_rows(
        [*(generate_text(n, 150) for n in range(60)), generate_text(60, 30_000)]
    )
]
METADATA_COLUMNS = "lang string, source string, n_chars long"


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Return a function that runs a named stage on edge-case rows with conflicting column names."""
    doc_ids = [*range(50), 0, None]
    labels = {
        "doc_id": doc_ids,
        "quality": [1] * 51 + [None],
        "toxic": [None] + [0] * 51,
    }
    benchmark = {"item_id": [1, 1, None, 2], "text": [ITEM, ITEM, "", None]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.table(benchmark), tmp_path / "benchmark.parquet")
    docs_df = documents(spark, EDGE_CASE_ROWS, METADATA_COLUMNS)
    return lambda stage: (
        docs_df,
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path)),
    )


def get_dropped_rows(input_df, output_df) -> list[tuple]:
    """Return the (doc_id, text) pairs a stage dropped, asserting that other rows are unchanged."""
    assert output_df.dtypes == input_df.dtypes
    before = Counter(collect_sorted_rows(input_df))
    after = Counter(collect_sorted_rows(output_df))
    assert not after - before
    return [row[:2] for row in (before - after).elements()]


def test_quality_stage_drops_rows_without_words_and_keeps_prose(on_odd_rows):
    dropped_texts = [text for _, text in get_dropped_rows(*on_odd_rows("quality"))]
    assert dropped_texts.count(None) == 2 and {"", " \t\r\n"} <= set(dropped_texts)
    assert max(len(text or "") for text in dropped_texts) < 20


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        ("near_dedup", [(None, FIRST), (9000, TWICE), (66, "two  WORDS")]),
        (
            "suffix_array_dedup",
            [(0, FIRST), (None, FIRST), (9000, TWICE), (9000, TWICE)],
        ),
        ("decontamination", [(9001, ITEM)]),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(on_odd_rows, stage, lost):
    assert_rows_equal(get_dropped_rows(*on_odd_rows(stage)), lost)


def test_packing_stage_includes_every_edge_case_row(on_odd_rows):
    docs_df, chunks_df = on_odd_rows("packing")
    assert collect_sorted_rows(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    schemas = {
        "documents": f"doc_id long, text string, {METADATA_COLUMNS}",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        make_dataframe(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(100)}
    passage = generate_text(500, 60)
    question = generate_text(501, 25)
    unique_texts = {n: generate_text(n, 150) for n in (220, 221, 230)}
    dirty_texts = {
        200: None,
        201: "ka!! " * 100,
        210: clean_texts[1],
        211: apply_random_edits(clean_texts[2], 1, 0),
    }
    dirty_texts |= {
        220: f"{unique_texts[220]} {passage}",
        221: f"{passage} {unique_texts[221]}",
    }
    dirty_texts |= {230: f"{unique_texts[230]} {question}", 231: question}
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": "aa",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for n, text in random.Random(0).sample(
            sorted((clean_texts | dirty_texts).items()), 108
        )
    ]
    tables = {
        "documents": docs,
        "labels": [{"doc_id": n, "quality": 1, "toxic": 0} for n in range(70)],
        "benchmark": [{"item_id": 1, "text": question}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected = clean_texts | dirty_texts
    stage_changes = [
        {200: None, 201: None},
        {210: None, 211: None},
        {220: f"{unique_texts[220]} ", 221: f" {unique_texts[221]}"},
        {230: f"{unique_texts[230]} ", 231: None},
    ]
    for (name, _), changes in zip(corpus_pipeline.STAGES, stage_changes):
        expected = {
            n: text for n, text in (expected | changes).items() if text is not None
        }
        actual = sorted(collect_sorted_rows(pq.read_table(tmp_path / "out" / name)))
        assert actual == [(n, t, "aa", "web", len(t)) for n, t in expected.items()]

    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for doc_id, _, token_bytes in sorted(
        collect_sorted_rows(chunks_df, "doc_id", "start", "ids")
    ):
        tokens_by_doc[doc_id] += memoryview(token_bytes).cast("I")
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as other_workspace:
        other_df = other_workspace.table(spark.range(2))
        with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
            temp_df = workspace.table(spark.range(3))
            files = temp_df.inputFiles()
            result_df = workspace.result(temp_df)
            raise ZeroDivisionError
        assert files and not any(
            Path(file.removeprefix("file:")).exists() for file in files
        )
        assert (result_df.count(), other_df.count()) == (3, 2)


def test_cli_writes_job_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("onsetflow.llm.__main__.build_session", lambda: spark)
    main(
        [
            "benchmark_overlap",
            "--input",
            str(data_dir / "sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 200
