"""DuckDB reference queries for the dataset jobs."""

from onsetflow.plans.duckdb_sql import (
    ACTIONS,
    FIRST_VALUE,
    LAST_VALUE,
    ONSETS,
    POOLED_READINGS,
    READINGS,
    VITALS,
    mean_vector,
)
from onsetflow.plans.features.duckdb_sql import build_anchored_bins_sql

_SPANS = f"""
    SELECT stay_id, min(charttime) AS first_time, max(charttime) AS last_time
    FROM ({READINGS}) GROUP BY stay_id
"""
_MEAN_LIST = (
    "["
    + ", ".join(f"avg(valuenum) FILTER (vital = '{vital}')" for vital in VITALS)
    + "]"
)


def join_points_to_events_sql(events: str, hours: int = 12) -> str:
    """Build SQL to left join each prediction point to its stay's events in the last ``hours``."""
    return f"""
        SELECT p.*, e.* EXCLUDE (stay_id)
        FROM prediction_points p LEFT JOIN ({events}) e
            ON e.stay_id = p.stay_id AND charttime BETWEEN t - to_hours({hours}) AND t
    """


def _build_horizon_flags_sql(prefix: str, time: str) -> str:
    return ", ".join(
        f"if(t < {time} AND {time} <= t + to_hours({hours}), 1, 0) AS {prefix}_{hours}h"
        for hours in (1, 2, 4)
    )


NEGATIVE_COHORT = f"""
    SELECT *,
        date_trunc('second', make_timestamp((epoch_us(first_time) + epoch_us(last_time)) // 2))
            AS anchor,
        0 AS label
    FROM ({_SPANS}) ANTI JOIN ({ONSETS}) USING (stay_id)
"""

EARLY_WINDOWS = f"""
    SELECT stay_id, onset_time, first_time, onset_time - INTERVAL 24 HOUR AS anchor, 0 AS label
    FROM ({_SPANS}) JOIN ({ONSETS}) USING (stay_id)
    WHERE first_time <= anchor
"""

_ANCHORS = f"""
    SELECT stay_id, onset_time AS anchor, 'onset' AS kind, 1 AS label FROM ({ONSETS})
    UNION ALL SELECT stay_id, anchor, 'negative', label FROM ({NEGATIVE_COHORT})
    UNION ALL SELECT stay_id, anchor, 'early', label FROM ({EARLY_WINDOWS})
"""

TRAINING_SET = f"""
    WITH anchors AS ({_ANCHORS})
    SELECT stay_id, anchor, kind, vital, bin_start, bin_start + INTERVAL 15 MINUTE AS bin_end,
        minutes_from_onset AS minutes_from_anchor,
        f.* EXCLUDE (stay_id, anchor, vital, bin_start, minutes_from_onset), label
    FROM ({build_anchored_bins_sql("FROM anchors")}) f JOIN anchors USING (stay_id, anchor)
"""

MASKED_SEQUENCES = f"""
    WITH steps AS (
        SELECT a.stay_id, anchor, label, step, {_MEAN_LIST} AS cells, count(valuenum) AS n
        FROM (SELECT *, unnest(range(48)) AS step FROM ({_ANCHORS})) a
        LEFT JOIN ({POOLED_READINGS}) r ON r.stay_id = a.stay_id
            AND charttime >= anchor + to_minutes(15 * step - 720)
            AND charttime < anchor + to_minutes(15 * step - 705)
        GROUP BY a.stay_id, anchor, label, step
    )
    SELECT stay_id, anchor, label,
        list([coalesce(cell, 0) FOR cell IN cells] ORDER BY step) AS means,
        list([(cell IS NOT NULL)::INT FOR cell IN cells] ORDER BY step) AS mask,
        coalesce(48 - min(step) FILTER (n > 0), 0)::INT AS seq_length
    FROM steps
    GROUP BY stay_id, anchor, label
"""

PRE_ONSET_TRAJECTORIES = f"""
    WITH hourly AS (
        SELECT stay_id, anchor, kind, vital,
            date_sub('hour', charttime, anchor)::INT AS hours_before, avg(valuenum) AS average
        FROM ({_ANCHORS}) JOIN ({READINGS}) USING (stay_id)
        WHERE charttime <= anchor AND hours_before <= 11
        GROUP BY ALL
    )
    SELECT kind, vital, hours_before, count(*) AS n_stays, avg(average) AS mean_val,
        median(average) AS median_val
    FROM hourly
    GROUP BY ALL
"""

HORIZON_LABELS = f"""
    SELECT point_id, stay_id, t, onset_time, onset_time IS NULL OR t < onset_time AS at_risk,
        {_build_horizon_flags_sql("label", "onset_time")}
    FROM prediction_points LEFT JOIN ({ONSETS}) USING (stay_id)
"""


def _build_earliest_actions_sql(prefix: str, condition: str) -> str:
    time_columns = ", ".join(
        f"min(action_time) FILTER (kind = '{kind}' AND {condition}) AS {prefix}_{kind}_time"
        for kind in ("culture", "antibiotic")
    )
    return f"""
        SELECT point_id, t, {time_columns}
        FROM prediction_points LEFT JOIN ({ACTIONS}) USING (subject_id)
        GROUP BY point_id, t
    """


ACTION_LABELS = f"""
    SELECT * EXCLUDE (t), {_build_horizon_flags_sql("culture", "next_culture_time")},
        {_build_horizon_flags_sql("antibiotic", "next_antibiotic_time")}
    FROM ({_build_earliest_actions_sql("next", "action_time > t")})
"""

STAGE_COLUMNS = """
    if(first_culture_time IS NULL OR first_antibiotic_time IS NULL, 1, 2) AS stage,
    if(stage = 2, greatest(first_culture_time, first_antibiotic_time), NULL) AS stage_two_since
"""

CARE_STAGE = f"""
    SELECT * EXCLUDE (t), {STAGE_COLUMNS} FROM ({_build_earliest_actions_sql("first", "action_time <= t")})
"""

TRAILING_VITAL_FEATURES = f"""
    SELECT point_id, vital,
        count(*) FILTER (charttime >= t - INTERVAL 1 HOUR) AS count_1h,
        count(*) FILTER (charttime >= t - INTERVAL 4 HOUR) AS count_4h,
        count(*) AS count_12h,
        avg(valuenum) FILTER (charttime >= t - INTERVAL 1 HOUR) AS mean_1h,
        avg(valuenum) FILTER (charttime >= t - INTERVAL 4 HOUR) AS mean_4h,
        avg(valuenum) AS mean_12h, min(valuenum) AS min_12h, max(valuenum) AS max_12h
    FROM ({join_points_to_events_sql(READINGS)})
    WHERE vital IS NOT NULL
    GROUP BY point_id, vital
"""

_KNOWN_VALUES = ", ".join(
    f"{LAST_VALUE} FILTER (known AND vital = '{vital}') AS \"{vital}\""
    for vital in VITALS
)

KNOWN_VITALS_AT_POINTS = f"""
    SELECT point_id, {_KNOWN_VALUES}, (count(DISTINCT vital) FILTER (known))::INT AS n_known
    FROM (SELECT *, storetime IS NULL OR storetime <= t AS known FROM ({join_points_to_events_sql(READINGS)}))
    GROUP BY point_id
"""

VITAL_TREND_FLAGS = f"""
    WITH changes AS (
        SELECT point_id, vital,
            if(count(DISTINCT charttime) > 1, {LAST_VALUE} - {FIRST_VALUE}, NULL) AS difference
        FROM ({join_points_to_events_sql(READINGS, 4)})
        GROUP BY point_id, vital
    )
    SELECT point_id, any_value(difference) FILTER (vital = 'map') AS map_change,
        any_value(difference) FILTER (vital = 'resp_rate') AS resp_rate_change,
        (map_change <= -10) IS TRUE AS map_falling,
        (resp_rate_change >= 4) IS TRUE AS resp_rate_rising
    FROM changes
    GROUP BY point_id
"""

MULTITASK_EXAMPLES = f"""
    WITH vitals AS (
        SELECT point_id, subject_id, {_MEAN_LIST} AS vital_means
        FROM ({join_points_to_events_sql(READINGS)}) GROUP BY point_id, subject_id
    ), texts AS (
        SELECT point_id, list(embedding) FILTER (embedding IS NOT NULL) AS vectors
        FROM ({join_points_to_events_sql("FROM notes")}) GROUP BY point_id
    )
    SELECT point_id, subject_id, if(subject_id % 5 = 0, 'test', 'train') AS split, stage,
        vital_means, {mean_vector("vectors")} AS note_embedding, label_4h AS onset_4h,
        culture_4h, antibiotic_4h
    FROM ({HORIZON_LABELS})
    JOIN ({ACTION_LABELS}) USING (point_id)
    JOIN ({CARE_STAGE}) USING (point_id)
    JOIN vitals USING (point_id)
    JOIN texts USING (point_id)
    WHERE at_risk
"""
