"""DuckDB SQL equivalents of the evaluation jobs."""

from onsetflow.plans.duckdb_sql import ACTIONS, hours_between

SCORED = "FROM risk_scores WHERE score IS NOT NULL AND label IS NOT NULL"


def build_grouped_metrics_sql(keys: str, scores_sql: str) -> str:
    """Build a query for counts, rank-sum AUROC, AUPRC and Brier score, grouped by ``keys``."""
    return f"""
        WITH ranked AS (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                avg(label) OVER (PARTITION BY {keys} ORDER BY score DESC) AS hit_rate
            FROM ({scores_sql})
            WINDOW rising AS (PARTITION BY {keys} ORDER BY score)
        )
        SELECT {keys}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
            (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2)
                / nullif(n_rows - n_positive, 0) AS auroc,
            avg(hit_rate) FILTER (label = 1) AS auprc, avg((score - label) ** 2) AS brier
        FROM ranked
        GROUP BY {keys}
    """


RANKING_METRICS = f"SELECT * EXCLUDE (brier) FROM ({build_grouped_metrics_sql('target, variant', SCORED)})"

THRESHOLD_CURVES = f"""
    SELECT DISTINCT target, variant, score AS threshold,
        count(*) FILTER (label = 1) OVER alerting AS true_positives,
        count(*) FILTER (label = 0) OVER alerting AS false_positives,
        avg(label) OVER alerting AS "precision",
        true_positives / nullif(sum(label) OVER model, 0) AS recall,
        false_positives / nullif(sum(1 - label) OVER model, 0) AS false_positive_rate
    FROM ({SCORED})
    WINDOW model AS (PARTITION BY target, variant), alerting AS (model ORDER BY score DESC)
"""

CALIBRATION_CURVE = f"""
    SELECT target, variant, least(floor(score * 10) + 1, 10)::INT AS bucket, count(*) AS n_rows,
        count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score,
        avg(label) AS event_rate
    FROM ({SCORED})
    GROUP BY ALL
"""

MODALITY_ABLATION = f"""
    WITH reduced AS (
        SELECT stay_id, t, target, variant, max(score) AS score, max(label) AS label
        FROM ({SCORED}) GROUP BY ALL
    ), pairs AS (
        SELECT target, v.variant, v.score, f.score AS full_score, f.label
        FROM reduced v JOIN reduced f USING (stay_id, t, target)
        WHERE v.variant <> 'full' AND f.variant = 'full'
    )
    SELECT target, variant, v.n_rows AS n_pairs, v.auroc, v.auprc, f.auroc AS full_auroc,
        f.auprc AS full_auprc, v.auroc - f.auroc AS auroc_delta, v.auprc - f.auprc AS auprc_delta
    FROM ({build_grouped_metrics_sql("target, variant", "FROM pairs")}) v
    JOIN ({build_grouped_metrics_sql("target, variant", "SELECT * REPLACE (full_score AS score) FROM pairs")}) f
        USING (target, variant)
"""

_STAGED_SCORES = f"""
    SELECT target, score, label, if(2 = (
        SELECT count(DISTINCT kind) FROM ({ACTIONS}) a
        WHERE a.subject_id = icustays.subject_id AND action_time <= t
    ), 2, 1) AS stage
    FROM ({SCORED}) JOIN icustays USING (stay_id)
    WHERE variant = 'full'
"""

METRICS_BY_CARE_STAGE = build_grouped_metrics_sql("target, stage", _STAGED_SCORES)


def _build_lead_times_sql(threshold: float) -> str:
    return f"""
        WITH alerts AS (
            SELECT stay_id, min(t) AS first_alert_time FROM risk_scores
            WHERE target = 'onset_4h' AND variant = 'full' AND score >= {threshold}
            GROUP BY stay_id
        )
        SELECT stay_id, first_alert_time, min(action_time) AS first_action_time,
            {hours_between("first_alert_time", "first_action_time")} AS lead_hours
        FROM alerts JOIN icustays s USING (stay_id)
        LEFT JOIN ({ACTIONS}) a ON a.subject_id = s.subject_id
            AND action_time BETWEEN intime AND coalesce(outtime, 'infinity')
        GROUP BY stay_id, first_alert_time
    """


LEAD_TIME = _build_lead_times_sql(0.5)

LEAD_TIME_BY_THRESHOLD = " UNION ALL ".join(f"""
    SELECT {percent} AS threshold_pct, count(*) AS n_alerted,
        count(*) FILTER (lead_hours > 0) AS n_early, count(*) FILTER (lead_hours <= 0) AS n_late,
        count(*) - count(lead_hours) AS n_no_action,
        median(lead_hours) FILTER (lead_hours > 0) AS median_lead_hours
    FROM ({_build_lead_times_sql(percent / 100)})
    """ for percent in range(10, 100, 10))

EXPLANATION_CASES = f"""
    WITH kinds AS (
        SELECT *, if(score < 0.5, score, -score) AS doubt,
            CASE WHEN score < 0.5 THEN 'miss' WHEN label = 1 THEN 'hit' ELSE 'false_alarm' END
                AS case_kind
        FROM ({SCORED})
        WHERE target = 'onset_4h' AND variant = 'full' AND (label = 1 OR score >= 0.5)
    ), cases AS (
        SELECT case_kind,
            row_number() OVER (PARTITION BY case_kind ORDER BY doubt, t, stay_id)::INT AS rank_no,
            stay_id, t, score
        FROM (SELECT DISTINCT ON (case_kind, stay_id) * FROM kinds ORDER BY doubt, t)
        QUALIFY rank_no <= 10
    )
    SELECT *, (
        SELECT note_id FROM notes WHERE notes.stay_id = cases.stay_id AND charttime <= t
        ORDER BY charttime DESC, note_id LIMIT 1
    ) AS note_id
    FROM cases
"""
