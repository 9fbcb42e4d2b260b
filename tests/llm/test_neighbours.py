"""Test approximate nearest neighbour search against brute force. All vectors are synthetic."""

import math

import numpy as np
import pytest

from onsetflow.llm.jobs import embedding_neighbours, read_table
from onsetflow.llm.neighbours import SearchSettings, measure_recall, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

COLUMNS = "vec_id long, embedding array<float>"


def test_searching_few_leaves_gives_high_recall_on_unnormalized_clustered_vectors(
    spark,
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    points = centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16)) / 3
    points = (points * rng.lognormal(sigma=0.3, size=(6000, 1))).astype(np.float32)
    points[::3] = points[0]
    vectors = make_dataframe(spark, enumerate(points.tolist()), COLUMNS)
    settings = SearchSettings(leaf_size=20, tile_size=100)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, settings
    )
    assert result.leaves_searched < 0.1 * settings.trees * 256

    neighbours = np.array(sorted(collect_sorted_rows(result.found))).reshape(600, 10, 4)
    points_f64 = points.astype(np.float64)
    recalls = []
    for query_id, (_, ranks, ids, scores) in zip(
        range(0, 6000, 10), neighbours.transpose(0, 2, 1)
    ):
        dot_products = (points_f64 * points_f64[query_id]).sum(axis=1)
        dot_products[query_id] = -np.inf
        assert scores == pytest.approx(dot_products[ids.astype(int)], rel=1e-12)
        assert ranks.tolist() == (np.lexsort((ids, -scores)) + 1).tolist()
        recalls.append(
            np.isin(ids, np.argsort(-dot_products, kind="stable")[:10]).mean()
        )
    assert np.mean(recalls) >= 0.93


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 0]),
        (5, [2, 1]),
        (5, [2, 1]),
        (3, [2, -1]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    rows += enumerate([None, [], [0, 0], [9, None], [9, math.nan], [math.inf, 1]], 10)
    vectors = with_conflicting_columns(make_dataframe(spark, rows, COLUMNS))
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id > 9")
    ).found
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_returns_k_neighbours_for_every_query(spark):
    points = np.random.default_rng(0).normal(size=(300, 2)).tolist()
    vectors = make_dataframe(spark, enumerate(points), COLUMNS)
    low_recall_settings = SearchSettings(trees=1, leaf_size=8, recall=0.1)
    assert (
        nearest_neighbours(vectors, vectors, 40, low_recall_settings).found.count()
        == 300 * 40
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = make_dataframe(spark, rows, COLUMNS)
    assert nearest_neighbours(vectors, vectors).found.collect() == []


def test_job_meets_recall_target(spark, data_dir):
    vectors = read_table(spark, data_dir / "sf0.1", "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = embedding_neighbours(spark, data_dir / "sf0.1")
    assert neighbours.count() == 20 * queries.count()
    assert measure_recall(neighbours, vectors, queries) >= 0.95
    assert measure_recall(
        neighbours.filter("rank <= 5"), vectors, queries
    ) == pytest.approx(0.25)
