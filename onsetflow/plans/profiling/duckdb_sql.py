"""DuckDB SQL equivalents of the profiling jobs that produce exact results."""

from onsetflow.plans.duckdb_sql import (
    QUARTER_HOUR,
    READINGS,
    SIGNAL_READINGS,
    SIGNAL_ROWS,
)

PLAUSIBILITY_REPORT = f"""
    WITH sources AS (
        SELECT signal_name, unnest(['arterial', 'cuff']) AS source,
            unnest([1, 2]) AS vital_source_type
        FROM signal_specs
    )
    SELECT signal_name, source, count(stay_id) - count(valuenum) AS n_null,
        count(*) FILTER (valuenum < min_value) AS n_below,
        count(*) FILTER (valuenum > max_value) AS n_above,
        count(*) FILTER (valuenum BETWEEN min_value AND max_value) AS n_kept,
        count(DISTINCT stay_id) FILTER (valuenum BETWEEN min_value AND max_value) AS n_stays
    FROM sources LEFT JOIN ({SIGNAL_ROWS}) USING (signal_name, vital_source_type)
    GROUP BY signal_name, source
"""

ARTERIAL_CUFF_AGREEMENT = f"""
    WITH bins AS (
        SELECT signal_name, stay_id, bin_start, avg(valuenum) FILTER (vital_source_type = 1)
            - avg(valuenum) FILTER (vital_source_type = 2) AS difference
        FROM ({SIGNAL_READINGS})
        GROUP BY ALL
    )
    SELECT signal_name, count(*) AS n_bins, count(DISTINCT stay_id) AS n_stays,
        avg(difference) AS bias, avg(abs(difference)) AS mean_abs_diff,
        stddev_samp(difference) AS std_diff
    FROM bins
    WHERE difference IS NOT NULL
    GROUP BY signal_name
"""

VITAL_SAMPLING_GAPS = f"""
    WITH times AS (
        SELECT *, {QUARTER_HOUR} AS bin_start,
            date_sub('microsecond', lag(charttime) OVER series, charttime) / 60e6 AS gap
        FROM (SELECT DISTINCT stay_id, vital, charttime FROM ({READINGS}))
        WINDOW series AS (PARTITION BY stay_id, vital ORDER BY charttime)
    )
    SELECT stay_id, vital, count(*) AS n_times, median(gap) AS median_gap, max(gap) AS max_gap,
        count(DISTINCT bin_start)
            / (date_sub('minute', min(bin_start), max(bin_start)) / 15 + 1) AS coverage
    FROM times
    GROUP BY stay_id, vital
"""
