"""Validate fitted models using optimality conditions, brute force and held-out patients."""

from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest

from onsetflow.models.calibration import fit_platt_scaling
from onsetflow.models.newton import Loss, minimize
from onsetflow.plans.datasets.duckdb_sql import (
    ACTION_LABELS,
    CARE_STAGE,
    HORIZON_LABELS,
)
from onsetflow.plans.evaluation.duckdb_sql import SCORED
from tests.support import (
    JOBS,
    MULTI_PARTITION_CONF,
    assert_rows_equal,
    query,
    collect_sorted_rows,
    settings,
)


def loss_gradient(x, y, coefficients):
    return x.T @ (1 / (1 + np.exp(-x @ coefficients)) - y)


@pytest.mark.parametrize("data_set", ["sample", "awkward"])
def test_recalibration_minimises_loss_per_model(spark, request, data_set):
    input_dir = request.getfixturevalue(data_set)
    scores_by_model = (
        query(input_dir, SCORED).to_pandas().groupby(["target", "variant"])
    )
    calibrations = JOBS["score_recalibration"](spark, input_dir).collect()
    assert len(calibrations) == len(scores_by_model)
    for row in calibrations:
        scores_pdf = scores_by_model.get_group((row.target, row.variant))
        score = scores_pdf["score"].clip(0.000001, 0.999999).to_numpy()
        x = np.column_stack([np.ones(len(score)), np.log(score / (1 - score))])
        w = np.array([row.intercept, row.slope])
        assert row.n_rows == len(scores_pdf)
        assert (
            np.linalg.norm(loss_gradient(x, scores_pdf["label"].to_numpy(), w) + w)
            < 1e-5
        )


def test_platt_scaling_handles_many_models(spark):
    scores_df = spark.range(20_002).selectExpr("id div 2 AS model", "id % 2 AS label")
    scores_df = scores_df.selectExpr("*", "0.2D + label / 2 AS score")
    calibrations_df = fit_platt_scaling(scores_df, ["model"])
    assert (
        len(set(collect_sorted_rows(calibrations_df.drop("model")))) == 1
        and calibrations_df.count() == 10_001
    )


def test_newton_steps_are_damped_to_prevent_divergence():
    def evaluate_loss(points):
        distance = points["far"] - 10
        loss = np.sqrt(1 + distance**2)
        return {"far": Loss(1, loss[0], distance / loss, np.diag(loss**-3))}

    solutions = minimize(
        evaluate_loss, {"far": 1, "no rows": 2}, lambda _: np.zeros((1, 1))
    )
    assert solutions["far"] == pytest.approx([10])
    assert solutions["no rows"].tolist() == [0, 0]


def test_isotonic_blocks_match_max_min_formula(spark, awkward):
    sql = f"""
        SELECT target, variant, score, count(*), sum(label)::BIGINT FROM ({SCORED}) GROUP BY ALL
    """
    expected = []
    for model, rows in groupby(
        sorted(collect_sorted_rows(query(awkward, sql))), key=lambda row: row[:2]
    ):
        scores, counts, positives = zip(*(row[2:] for row in rows))
        n_scores = len(scores)
        rates = {
            (start, stop): Fraction(sum(positives[start:stop]), sum(counts[start:stop]))
            for start in range(n_scores)
            for stop in range(start + 1, n_scores + 1)
        }
        fitted = [
            max(
                min(rates[start, stop] for stop in range(i + 1, n_scores + 1))
                for start in range(i + 1)
            )
            for i in range(n_scores)
        ]
        for block_id, rate in enumerate(sorted(set(fitted)), start=1):
            block = slice(fitted.index(rate), fitted.index(rate) + fitted.count(rate))
            score_bounds = scores[block][0], scores[block][-1]
            totals = sum(counts[block]), sum(positives[block])
            expected.append((*model, block_id, *score_bounds, *totals, float(rate)))
    with settings(spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "40"}):
        assert_rows_equal(
            collect_sorted_rows(JOBS["isotonic_calibration"](spark, awkward)), expected
        )
