"""Approximate and bootstrap estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from onsetflow.plans.duckdb_sql import READINGS
from onsetflow.plans.evaluation.duckdb_sql import SCORED, build_grouped_metrics_sql
from tests.support import JOBS, at, pairwise_auroc, query, collect_sorted_rows, table


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, data_dir):
    return awkward if request.param == "awkward" else data_dir / request.param


def assert_near_rank(values, estimate, quantile):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_value_quantiles(spark, folder):
    sql = """
        SELECT itemid, list(valuenum ORDER BY valuenum) FROM chartevents
        WHERE valuenum IS NOT NULL GROUP BY itemid
    """
    values_by_item = dict(collect_sorted_rows(query(folder, sql)))
    rows = JOBS["item_value_quantiles"](spark, folder).collect()
    assert sorted(row.itemid for row in rows) == sorted(values_by_item)
    for row in rows:
        values = values_by_item[row.itemid]
        assert (row.n_values, row.min_val, row.max_val) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 25, 50, 75, 99):
            assert_near_rank(values, row[f"p{percentile:02d}"], percentile / 100)


def test_delay_quantiles(spark, folder):
    sql = f"""
        SELECT vital, list_sort(list(date_sub('microsecond', charttime, storetime) / 60e6))
        FROM ({READINGS}) WHERE storetime IS NOT NULL GROUP BY vital
    """
    delays_by_vital = dict(collect_sorted_rows(query(folder, sql)))
    rows = JOBS["charting_delay_profile"](spark, folder).collect()
    assert sorted(row.vital for row in rows) == sorted(delays_by_vital)
    for row in rows:
        delays = delays_by_vital[row.vital]
        counts_over_limit = [
            len(delays) - bisect_right(delays, limit) for limit in (60, 1440)
        ]
        assert [row.n_delays, row.n_over_1h, row.n_over_24h] == [
            len(delays),
            *counts_over_limit,
        ]
        for percentile in (50, 90, 99):
            assert_near_rank(delays, row[f"p{percentile}"], percentile / 100)


def test_coverage_estimates(spark, folder):
    sql = """
        SELECT itemid, count(*), count(valuenum),
            count(DISTINCT stay_id) FILTER (valuenum IS NOT NULL),
            count(DISTINCT (stay_id, date_trunc('hour', charttime))) FILTER (valuenum IS NOT NULL)
        FROM chartevents GROUP BY itemid
    """
    estimates = sorted(
        collect_sorted_rows(JOBS["item_coverage_estimates"](spark, folder))
    )
    for actual, expected in zip(
        estimates, sorted(collect_sorted_rows(query(folder, sql))), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=2 if expected[2] else 0
        )


def test_monthly_auroc(spark, folder):
    periods_sql = (
        f"SELECT *, unnest([strftime(t, '%Y-%m'), 'all']) AS period FROM ({SCORED})"
    )
    exact = sorted(
        collect_sorted_rows(
            query(
                folder,
                build_grouped_metrics_sql("target, variant, period", periods_sql),
            )
        )
    )
    estimates = sorted(
        collect_sorted_rows(JOBS["approx_ranking_metrics"](spark, folder))
    )
    for actual, expected in zip(estimates, exact, strict=True):
        assert actual[:5] == expected[:5]
        assert actual[5] == pytest.approx(expected[5], abs=0.0015)


def make_risk_score_inputs(spark, stay_ids, scores, labels):
    common_fields = {"t": at("10"), "target": "onset_4h", "variant": "full"}
    records = (
        {**common_fields, "stay_id": stay_id, "score": score, "label": label}
        for stay_id, score, label in zip(
            stay_ids.tolist(), scores.tolist(), labels.tolist()
        )
    )
    return {"risk_scores": table(spark, "risk_scores", records)}


def test_monthly_auroc_is_accurate_for_scores_near_zero(spark):
    rng = np.random.default_rng(0)
    labels = rng.binomial(1, 0.05, 20_000)
    scores = 1e-12 * np.exp(rng.normal(labels))
    metrics_df = JOBS["approx_ranking_metrics"](
        spark, make_risk_score_inputs(spark, labels, scores, labels)
    )
    expected = pairwise_auroc(scores, labels)
    assert metrics_df.first().approx_auroc == pytest.approx(expected, abs=0.0015)


def test_confidence_interval_matches_stay_level_bootstrap(spark):
    # Between-stay variance far exceeds within-stay variance, and stay 0 has a third of the rows.
    rng = np.random.default_rng(0)
    n_stays = 120
    stay_ids = np.concatenate([np.zeros(600, int), np.repeat(np.arange(n_stays), 10)])
    labels = rng.binomial(1, rng.choice([0.02, 0.6], n_stays)[stay_ids])
    scores = 1 / (
        1
        + np.exp(-rng.normal(labels + rng.normal(size=n_stays)[stay_ids], 0.3).round(2))
    )

    def sample_bootstrap_auroc():
        weights = np.bincount(rng.integers(n_stays, size=n_stays), minlength=n_stays)[
            stay_ids
        ]
        return pairwise_auroc(np.repeat(scores, weights), np.repeat(labels, weights))

    low, high = np.quantile(
        [sample_bootstrap_auroc() for _ in range(2000)], [0.025, 0.975]
    )
    inputs = make_risk_score_inputs(spark, stay_ids, scores, labels)
    actual = JOBS["auroc_bootstrap_interval"](spark, inputs).first()
    assert (actual.n_stays, actual.auroc) == (
        n_stays,
        pytest.approx(pairwise_auroc(scores, labels)),
    )
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (low, high), abs=(high - low) / 8
    )

    repartitioned_inputs = {"risk_scores": inputs["risk_scores"].repartition(7)}
    assert (
        JOBS["auroc_bootstrap_interval"](spark, repartitioned_inputs).first() == actual
    )


def test_confidence_interval_requires_both_classes(spark, awkward):
    rows = JOBS["auroc_bootstrap_interval"](spark, awkward).collect()
    intervals = {row.target: row for row in rows}
    assert intervals["Onset_4h"][2:] == intervals["culture"][2:] == (None, None, None)
    two_class_row = intervals["onset_4h"]
    assert 0 <= two_class_row.ci_low < two_class_row.auroc < two_class_row.ci_high <= 1
