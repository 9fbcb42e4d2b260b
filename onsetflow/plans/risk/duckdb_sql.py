"""DuckDB SQL equivalents of the jobs that use the supplied linear model."""

from onsetflow.plans.datasets.duckdb_sql import join_points_to_events_sql
from onsetflow.plans.duckdb_sql import LAST_VALUE, ONSETS, QUARTER_HOUR

MODEL_READINGS = (
    "FROM chartevents JOIN risk_weights USING (itemid) WHERE valuenum IS NOT NULL"
)
Z_SCORE = "if(value IS NULL, NULL, least(5, greatest(-5, (value - center) / spread)))"
RISK = f"""
    count(value)::INT AS n_vitals, 1 / (1 + exp(3 - coalesce(sum(weight * {Z_SCORE}), 0))) AS risk
"""

LATEST_VALUES = f"""
    SELECT point_id, vital, weight, center, spread, {LAST_VALUE} AS value
    FROM ({join_points_to_events_sql(MODEL_READINGS)})
    GROUP BY ALL
"""

LINEAR_RISK_SCORES = f"SELECT point_id, {RISK} FROM ({LATEST_VALUES}) GROUP BY point_id"

TOP_VITAL_CONTRIBUTORS = f"""
    SELECT point_id,
        row_number() OVER (PARTITION BY point_id ORDER BY round(abs(contribution), 9) DESC, vital)
            ::INT AS rank_no,
        vital, value, contribution
    FROM (SELECT *, weight * {Z_SCORE} AS contribution FROM ({LATEST_VALUES}))
    WHERE value IS NOT NULL
    QUALIFY rank_no <= 3
"""

TOP_TIME_WINDOWS = f"""
    WITH means AS (
        SELECT stay_id, {QUARTER_HOUR} AS bin_start, vital, weight, center, spread,
            avg(valuenum) AS value
        FROM ({MODEL_READINGS}) JOIN ({ONSETS}) USING (stay_id)
        WHERE charttime BETWEEN onset_time - INTERVAL 12 HOUR AND onset_time
        GROUP BY ALL
    ), bins AS (
        SELECT stay_id, bin_start, sum(size) AS importance,
            first(vital ORDER BY round(size, 9) DESC, vital) AS lead_vital
        FROM (SELECT *, abs(weight * {Z_SCORE}) AS size FROM means)
        GROUP BY ALL
    )
    SELECT stay_id,
        row_number() OVER (PARTITION BY stay_id ORDER BY round(importance, 9) DESC, bin_start DESC)
            ::INT AS rank_no,
        bin_start, importance, lead_vital
    FROM bins
    QUALIFY rank_no <= 3
"""
