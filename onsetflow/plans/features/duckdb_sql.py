"""DuckDB SQL equivalents of the feature jobs."""

from onsetflow.plans.cohort.duckdb_sql import ONSET_COHORT
from onsetflow.plans.duckdb_sql import (
    LAST_VALUE,
    ONSETS,
    POOLED_READINGS,
    QUARTER_HOUR,
    READINGS,
    SIGNAL_READINGS,
    SLOPE,
    STATISTICS,
    VITAL_MEANS,
    VITALS,
    with_tables,
)
from onsetflow.plans.ingest.duckdb_sql import IMPORTED_ONSETS

_BEFORE_ONSET = "charttime BETWEEN onset_time - INTERVAL 12 HOUR AND onset_time"


def build_anchored_bins_sql(
    anchors_sql: str, hours: int = 12, bin_minutes: int = 15
) -> str:
    """Build a query for the binned features in the lookback window of each anchor.

    ``anchors_sql`` must return ``stay_id`` and ``anchor`` columns.
    """
    return f"""
        WITH bins AS (
            SELECT stay_id, anchor, vital,
                date_trunc('hour', charttime)
                    + to_minutes(minute(charttime) // {bin_minutes} * {bin_minutes}) AS bin_start,
                date_diff('minute', anchor, max(charttime)) AS minutes_from_onset,
                {STATISTICS}, {SLOPE}
            FROM ({anchors_sql}) JOIN ({READINGS}) USING (stay_id)
            WHERE charttime BETWEEN anchor - to_hours({hours}) AND anchor
            GROUP BY stay_id, anchor, vital, bin_start
        )
        SELECT b.*, p.last_val AS prev_last_val, b.last_val - p.last_val AS delta_last
        FROM bins b ASOF LEFT JOIN bins p ON b.stay_id = p.stay_id AND b.anchor = p.anchor
            AND b.vital = p.vital AND b.bin_start > p.bin_start
    """


_ONSET_ANCHORS = f"SELECT stay_id, onset_time AS anchor FROM ({ONSETS})"

VITAL_BIN_FEATURES = f"""
    SELECT stay_id, vital, bin_start, bin_start + INTERVAL 15 MINUTE AS bin_end,
        * EXCLUDE (stay_id, anchor, vital, bin_start), 1 AS label
    FROM ({build_anchored_bins_sql(_ONSET_ANCHORS)})
"""

VITAL_BINS_CUSTOM_SIZE = f"""
    SELECT * EXCLUDE (anchor), 1 AS label FROM ({build_anchored_bins_sql(_ONSET_ANCHORS, 6, 25)})
"""

ONSET_FEATURES_END_TO_END = with_tables(VITAL_BIN_FEATURES, cohort=ONSET_COHORT)

_TIMELY_CHART = """
    FROM chartevents WHERE storetime IS NULL OR storetime <= charttime + INTERVAL 1 HOUR
"""

VITAL_BINS_UPSERT = f"""
    SELECT n.*,
        CASE WHEN o.count_val IS NULL THEN 'inserted'
            WHEN o.count_val <> n.count_val OR o.prev_last_val IS DISTINCT FROM n.prev_last_val
            THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({VITAL_BIN_FEATURES}) n
    LEFT JOIN ({with_tables(VITAL_BIN_FEATURES, chartevents=_TIMELY_CHART)}) o
        USING (stay_id, vital, bin_start)
"""

_WIDE_COLUMNS = ", ".join(
    f"any_value({column}) FILTER (vital = '{vital}') AS {vital}_{column.partition('_')[0]}"
    for vital in VITALS
    for column in ("min_val", "max_val", "mean_val", "std_val", "slope", "delta_last")
)

WIDE_BIN_FEATURES = f"""
    SELECT stay_id, bin_start, {_WIDE_COLUMNS} FROM ({VITAL_BIN_FEATURES}) GROUP BY ALL
"""

CELSIUS_TEMPERATURE_FEATURES = f"""
    WITH temperatures AS (
        SELECT *, valuenum AS celsius FROM chartevents
        WHERE itemid = 223762 AND valuenum BETWEEN 25 AND 45
        UNION ALL
        SELECT *, (valuenum - 32) / 1.8 FROM chartevents
        WHERE itemid = 223761 AND valuenum BETWEEN 77 AND 113
    )
    SELECT stay_id, {QUARTER_HOUR} AS bin_start, min(celsius) AS min_val, max(celsius) AS max_val,
        avg(celsius) AS mean_val, count(*) AS count_val,
        count(*) FILTER (itemid = 223761) AS n_converted
    FROM temperatures JOIN ({ONSETS}) USING (stay_id)
    WHERE {_BEFORE_ONSET}
    GROUP BY ALL
"""

IS_PREFERRED_SOURCE = """
    vital_source_type = min(vital_source_type) OVER (PARTITION BY signal_name, stay_id, bin_start)
"""
_PREVIOUS_LAST = (
    "lag(last_val) OVER (PARTITION BY signal_name, stay_id ORDER BY bin_start)"
)

FUSED_SIGNAL_FEATURES = f"""
    WITH used AS (
        FROM ({SIGNAL_READINGS}) JOIN ({ONSETS}) USING (stay_id)
        WHERE {_BEFORE_ONSET}
        QUALIFY {IS_PREFERRED_SOURCE}
    ), bins AS (
        SELECT signal_name, stay_id, bin_start, {STATISTICS},
            (last_val - first_val)
                / nullif(date_sub('second', min(charttime), max(charttime)), 0) AS slope,
            min(date_sub('minute', charttime, onset_time)) AS minutes_from_onset,
            vital_source_type
        FROM used
        GROUP BY signal_name, stay_id, bin_start, vital_source_type
    )
    SELECT *, {_PREVIOUS_LAST} AS prev_last_val, last_val - prev_last_val AS delta_last, 1 AS label
    FROM bins
"""


def build_signal_spec_sql(
    arterial_items: list[int], cuff_items: list[int], max_value: int
) -> str:
    """Build a query for a ``signal_specs`` table containing a single signal."""
    return f"""
        SELECT 'signal' AS signal_name, {arterial_items} AS arterial_items, {cuff_items} AS cuff_items,
            0 AS min_value, {max_value} AS max_value
    """


MEAN_PRESSURE = build_signal_spec_sql([220052, 225312], [220181], 250)
_UNNAMED_SIGNAL = f"SELECT * EXCLUDE (signal_name) FROM ({FUSED_SIGNAL_FEATURES})"

FUSED_SBP_FEATURES = with_tables(
    _UNNAMED_SIGNAL, signal_specs=build_signal_spec_sql([220050], [220179], 300)
)

CSV_COHORT_MAP_FEATURES = with_tables(
    _UNNAMED_SIGNAL, signal_specs=MEAN_PRESSURE, cohort=IMPORTED_ONSETS
)

STAY_FUSED_BINS = f"""
    WITH bins AS (
        SELECT signal_name, stay_id, bin_start, min(vital_source_type) AS vital_source_type,
            count(*) FILTER (used) AS count_val, avg(valuenum) FILTER (used) AS mean_val,
            {LAST_VALUE} FILTER (used) AS last_val, count(*) FILTER (NOT used) AS n_displaced
        FROM (SELECT *, {IS_PREFERRED_SOURCE} AS used FROM ({SIGNAL_READINGS}))
        GROUP BY ALL
    )
    SELECT *, last_val - {_PREVIOUS_LAST} AS delta_last FROM bins
"""

STAY_VITAL_BINS = " UNION ALL ".join(f"""
    SELECT {minutes} AS bin_minutes, stay_id, vital,
        time_bucket(to_minutes({minutes}), charttime) AS bin_start, {STATISTICS}, {SLOPE}
    FROM ({READINGS})
    GROUP BY stay_id, vital, bin_start
    """ for minutes in (15, 60, 240))

VITAL_GRID = f"""
    WITH cells AS (
        SELECT *, onset_time + to_minutes(minutes_from_onset) AS opens
        FROM (SELECT *, unnest(range(-720, 1, 15)) AS minutes_from_onset FROM ({ONSETS}))
    )
    SELECT c.stay_id, opens AS charttime, minutes_from_onset, {VITAL_MEANS}, 1 AS label
    FROM cells c LEFT JOIN ({POOLED_READINGS}) r ON r.stay_id = c.stay_id
        AND r.charttime >= opens AND r.charttime < opens + INTERVAL 15 MINUTE
    GROUP BY c.stay_id, opens, minutes_from_onset
"""

GRID_FORWARD_FILL = f"""
    WITH cells AS (
        SELECT stay_id, minutes_from_onset, unnest({list(VITALS)}) AS vital,
            unnest([{", ".join(f"{vital}_mean" for vital in VITALS)}]) AS mean
        FROM ({VITAL_GRID})
        WHERE minutes_from_onset < 0
    )
    SELECT c.stay_id, c.vital, c.minutes_from_onset, c.mean IS NOT NULL AS observed,
        seen.mean AS filled_val, c.minutes_from_onset - seen.minutes_from_onset AS minutes_stale
    FROM cells c ASOF LEFT JOIN (FROM cells WHERE mean IS NOT NULL) seen
        USING (stay_id, vital, minutes_from_onset)
"""

OBSERVATION_BOUNDS = f"""
    SELECT stay_id, onset_time, min(charttime) AS first_data_time,
        onset_time - INTERVAL 12 HOUR AS desired_start,
        greatest(first_data_time, desired_start) AS actual_start,
        count(*) FILTER ({_BEFORE_ONSET}) AS n_readings
    FROM ({ONSETS}) JOIN ({READINGS}) USING (stay_id)
    GROUP BY stay_id, onset_time
"""

LOOKBACK_READINGS = f"""
    SELECT stay_id, vital, row_number() OVER series AS seq, charttime, valuenum,
        date_sub('microsecond', charttime, onset_time) / 1e6 AS seconds_before_onset,
        date_sub('microsecond', lag(charttime) OVER series, charttime) / 1e6
            AS seconds_since_previous
    FROM ({ONSETS}) JOIN ({READINGS}) USING (stay_id)
    WHERE {_BEFORE_ONSET}
    WINDOW series AS (PARTITION BY stay_id, vital ORDER BY charttime, valuenum)
"""
