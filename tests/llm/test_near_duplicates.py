"""Test near-duplicate grouping against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from onsetflow.llm.components import connected_components
from onsetflow.llm.duckdb_sql import NEAR_DUPLICATE_COMPONENTS
from onsetflow.llm.jobs import near_duplicate_components
from onsetflow.llm.minhash import SimilarityConfig, shingle_sets, minhash_signatures
from onsetflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from onsetflow.llm.workspace import Workspace
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_dataframe,
    query,
    collect_sorted_rows,
)


def brute_force_near_duplicates(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    doc_shingles, shingle_size = [], similarity.words
    for _, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        doc_shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if doc_shingles[a] and 100 * len(
            doc_shingles[a] & doc_shingles[b]
        ) >= similarity.percent * len(doc_shingles[a] | doc_shingles[b]):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    ids = [doc_id for doc_id, _ in rows]
    non_null_members = [
        (group, doc_id) for group, doc_id in zip(groups, ids) if doc_id is not None
    ]
    min_id_by_group = dict(sorted(non_null_members, reverse=True))
    return [
        (doc_id, len(shingles), min_id_by_group.get(group))
        for doc_id, shingles, group in zip(ids, doc_shingles, groups)
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_size"),
    [(SimilarityConfig(3, 85), 200_000), (SimilarityConfig(5, 80), 1000)],
)
def test_groups_match_brute_force(spark, similarity, tile_size):
    edit_chain = [generate_text(1, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    random.Random(0).shuffle(edit_chain)
    unique_words = [f"w{index}" for index in range(104)]
    texts = [
        *edit_chain,
        # A cluster near the similarity threshold, in which some documents match few or no others.
        *(
            apply_random_edits(generate_text(2, 100), 1 + seed % 4, seed)
            for seed in range(80)
        ),
        *(" ".join(unique_words[:size]) for size in (102, 87, 73, 30, 24)),
        *(apply_random_edits(generate_text(3, 40_000), 50, seed) for seed in range(2)),
        *[generate_text(4, 50), generate_text(4, 50).upper()] * 10,
    ]
    rows = with_edge_case_rows(texts)
    actual = near_duplicate_groups(documents(spark, rows), similarity, tile_size)
    assert_rows_equal(
        collect_sorted_rows(actual), brute_force_near_duplicates(rows, similarity)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 0)),
        (None, text),
        (7, "x"),
        (7, "x"),
        (8, ""),
        (9, ""),
    ]
    docs = documents(spark, [*rows, (10, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(collect_sorted_rows(deduplicated, "doc_id")) == [
        (3,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_collisions_follow_binomial_distribution():
    pairs = [
        [f"p{n}w{w}" for w in range(offset, offset + 90)]
        for n in range(3000)
        for offset in (0, 10)
    ]
    texts = pa.array([" ".join(words).encode() for words in pairs])
    signatures = minhash_signatures(*shingle_sets(texts, 1), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= SimilarityConfig(percent=80).min_collisions


def test_long_path_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = make_dataframe(
        spark, [*zip(nodes, nodes[1:]), (70, 70), (81, 80)], "left long, right long"
    )
    with Workspace(spark) as workspace:
        roots = dict(collect_sorted_rows(connected_components(workspace, edges)))
    assert roots == dict.fromkeys(range(1, 60), 0) | {81: 80}


def test_job_matches_reference_sql(spark, sample):
    assert_tables_equal(
        near_duplicate_components(spark, sample),
        query(sample, NEAR_DUPLICATE_COMPONENTS),
    )
