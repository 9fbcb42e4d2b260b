"""DuckDB SQL for the expected output of each streaming job once all input has arrived."""

from onsetflow.plans.datasets.duckdb_sql import STAGE_COLUMNS
from onsetflow.plans.duckdb_sql import (
    ACTIONS,
    FIRST_VALUE,
    LAST_VALUE,
    QUARTER_HOUR,
    READINGS,
    SIGNAL_READINGS,
    SLOPE,
    STATISTICS,
    VITAL_MEANS,
    mean_vector,
    with_tables,
)
from onsetflow.plans.features.duckdb_sql import IS_PREFERRED_SOURCE, MEAN_PRESSURE
from onsetflow.plans.risk.duckdb_sql import MODEL_READINGS, RISK

_TIMELY_READINGS = f"""
    FROM ({READINGS}) WHERE storetime IS NULL OR storetime <= charttime + INTERVAL 2 HOUR
"""

STREAM_VITAL_BINS = f"""
    SELECT stay_id, vital, {QUARTER_HOUR} AS bin_start, {STATISTICS}, {SLOPE}
    FROM ({_TIMELY_READINGS})
    GROUP BY stay_id, vital, bin_start
"""

STREAM_CLOSED_VITAL_BINS = f"""
    FROM ({STREAM_VITAL_BINS})
    WHERE bin_start + INTERVAL 15 MINUTE
        <= (SELECT max(storetime) - INTERVAL 2 HOUR FROM ({READINGS}))
"""

STREAM_VITAL_DELTAS = f"""
    SELECT *, lag(bin_start) OVER series AS prev_bin_start,
        lag(last_val) OVER series AS prev_last_val, last_val - prev_last_val AS delta_last
    FROM (
        SELECT stay_id, vital, {QUARTER_HOUR} AS bin_start, {LAST_VALUE} AS last_val
        FROM ({READINGS}) GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY stay_id, vital ORDER BY bin_start)
"""

STREAM_FUSED_MAP = with_tables(
    f"""
    SELECT stay_id, bin_start, vital_source_type, min(valuenum) AS min_val,
        max(valuenum) AS max_val, avg(valuenum) AS mean_val, count(*) AS count_val,
        {LAST_VALUE} AS last_val
    FROM (FROM ({SIGNAL_READINGS}) QUALIFY {IS_PREFERRED_SOURCE})
    GROUP BY ALL
    """,
    signal_specs=MEAN_PRESSURE,
)

STREAM_SLIDING_TRENDS = f"""
    SELECT stay_id, vital,
        time_bucket(INTERVAL 30 MINUTE, charttime) - to_minutes(back) AS window_start,
        count(*) AS count_val, {FIRST_VALUE} AS first_val, {LAST_VALUE} AS last_val,
        last_val - first_val AS change
    FROM (SELECT *, unnest([0, 30, 60, 90]) AS back FROM ({READINGS}))
    GROUP BY stay_id, vital, window_start
    HAVING count(DISTINCT charttime) > 1
        AND (vital = 'map' AND change <= -10 OR vital = 'resp_rate' AND change >= 4)
"""

STREAM_MULTIMODAL_BINS = f"""
    WITH hourly AS (
        SELECT stay_id, date_trunc('hour', charttime) AS hour_start, {VITAL_MEANS},
            count(embedding) AS n_notes, list(embedding) FILTER (embedding IS NOT NULL) AS vectors
        FROM (
            ({READINGS}) UNION ALL BY NAME
            (FROM notes WHERE stay_id IS NOT NULL AND embedding IS NOT NULL)
        )
        GROUP BY ALL
    )
    SELECT * EXCLUDE (vectors), {mean_vector("vectors")} AS note_embedding FROM hourly
"""

STREAM_CARE_STAGE = f"""
    SELECT subject_id, min(action_time) FILTER (kind = 'culture') AS first_culture_time,
        min(action_time) FILTER (kind = 'antibiotic') AS first_antibiotic_time, {STAGE_COLUMNS}
    FROM ({ACTIONS})
    GROUP BY subject_id
"""

STREAM_CULTURE_ANTIBIOTIC_PAIRS = """
    SELECT DISTINCT subject_id, micro_specimen_id, charttime AS culture_time,
        starttime AS antibiotic_time, if(charttime < starttime, 'prior', 'next') AS side
    FROM microbiologyevents JOIN antibiotic USING (subject_id)
    WHERE charttime <> starttime
        AND charttime BETWEEN starttime - INTERVAL 72 HOUR AND starttime + INTERVAL 24 HOUR
"""

STREAM_PATIENT_STATE = f"""
    WITH vitals AS (
        SELECT stay_id, vital, weight, center, spread, max(charttime) AS charted,
            {LAST_VALUE} AS value
        FROM ({MODEL_READINGS}) GROUP BY ALL
    )
    SELECT stay_id, max(charted) AS last_time, {RISK},
        if(stage_two_since <= last_time, 2, 1) AS stage
    FROM vitals JOIN icustays USING (stay_id) LEFT JOIN ({STREAM_CARE_STAGE}) USING (subject_id)
    GROUP BY stay_id, stage_two_since
"""

STREAM_RISK_UPDATES = f"""
    WITH bins AS (
        SELECT stay_id, vital, {QUARTER_HOUR} + INTERVAL 15 MINUTE AS bin_end, {LAST_VALUE} AS value
        FROM ({MODEL_READINGS}) GROUP BY ALL
    ), risks AS (
        SELECT stay_id, bin_end, {RISK}
        FROM (FROM (SELECT DISTINCT stay_id, bin_end FROM bins), risk_weights)
        ASOF JOIN bins USING (stay_id, vital, bin_end)
        GROUP BY stay_id, bin_end
    )
    SELECT *, lag(risk) OVER (PARTITION BY stay_id ORDER BY bin_end) AS prev_risk FROM risks
"""

STREAM_RISK_ALERTS = """
    WITH alerts AS (
        SELECT stay_id, target, t, max(score) AS score,
            t > lag(t) OVER (PARTITION BY stay_id, target ORDER BY t) + INTERVAL 4 HOUR AS opens
        FROM risk_scores
        WHERE variant = 'full' AND score >= 0.5
        GROUP BY stay_id, target, t
    )
    SELECT stay_id, target, min(t) AS first_time, max(t) AS last_time, count(*) AS n_times,
        max(score) AS peak_score
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stay_id, target ORDER BY t) AS episode
        FROM alerts
    )
    GROUP BY stay_id, target, episode
"""
