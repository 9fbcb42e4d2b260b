"""Shared SQL fragments for the DuckDB reference queries that reproduce each job's result.

The queries favour simplicity over speed: they join every pair and sort whole groups. That
makes them an independent check of the jobs' distributed implementations on small datasets.
"""

VITALS = ("heart_rate", "map", "sbp", "dbp", "resp_rate", "spo2", "temperature")

ONSETS = """
    SELECT stay_id, min(sofa_time) AS onset_time
    FROM cohort
    WHERE stay_id IS NOT NULL AND sofa_time IS NOT NULL
    GROUP BY stay_id
"""

READINGS = """
    SELECT stay_id, vital, charttime, storetime, valuenum
    FROM chartevents
    JOIN (
        VALUES ('heart_rate', 220045), ('map', 220052), ('sbp', 220179), ('dbp', 220180),
            ('resp_rate', 220210), ('spo2', 220277),
            ('temperature', 223761), ('temperature', 223762)
    ) AS items (vital, itemid) USING (itemid)
    WHERE valuenum IS NOT NULL
"""

POOLED_READINGS = """
    SELECT stay_id, vital, charttime, valuenum
    FROM chartevents
    JOIN (
        SELECT vital, unnest(items) AS itemid
        FROM (
            VALUES ('heart_rate', [220045, 220046, 220047]), ('map', [220052, 220181, 225312]),
                ('sbp', [220179, 220050]), ('dbp', [220180, 220051]),
                ('resp_rate', [220210, 224688]), ('spo2', [220277, 220227]),
                ('temperature', [223761, 223762])
        ) AS lists (vital, items)
    ) USING (itemid)
    WHERE valuenum IS NOT NULL
"""

SIGNAL_ROWS = """
    SELECT signal_name, stay_id, charttime, valuenum, min_value, max_value,
        if(list_contains(arterial_items, itemid), 1, 2) AS vital_source_type
    FROM chartevents
    JOIN signal_specs ON list_contains(arterial_items, itemid) OR list_contains(cuff_items, itemid)
"""

QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, charttime)"

SIGNAL_READINGS = f"""
    SELECT *, {QUARTER_HOUR} AS bin_start
    FROM ({SIGNAL_ROWS})
    WHERE valuenum BETWEEN min_value AND max_value
"""

ACTIONS = """
    SELECT subject_id, 'culture' AS kind,
        coalesce(charttime, chartdate::DATE::TIMESTAMP) AS action_time
    FROM microbiologyevents
    WHERE upper(trim(spec_type_desc, ' ')) = 'BLOOD CULTURE'
    UNION ALL
    SELECT subject_id, 'antibiotic', starttime
    FROM antibiotic
    WHERE upper(trim(route, ' ')) IN ('IV', 'IM', 'PO') AND starttime IS NOT NULL
"""

FIRST_VALUE = "first(valuenum ORDER BY charttime, valuenum)"
LAST_VALUE = "last(valuenum ORDER BY charttime, valuenum)"

STATISTICS = f"""
    min(valuenum) AS min_val, max(valuenum) AS max_val, avg(valuenum) AS mean_val,
    stddev_samp(valuenum) AS std_val, count(*) AS count_val,
    {FIRST_VALUE} AS first_val, {LAST_VALUE} AS last_val
"""

SLOPE = f"""
    ({LAST_VALUE} - {FIRST_VALUE})
        / nullif(date_diff('second', min(charttime), max(charttime)), 0) AS slope
"""

VITAL_MEANS = ", ".join(
    f"avg(valuenum) FILTER (vital = '{vital}') AS {vital}_mean" for vital in VITALS
)


def hours_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def mean_vector(vectors: str) -> str:
    """Build SQL for the element-wise mean of a list of embeddings; a null list yields null."""
    return f"""
        CASE WHEN {vectors} IS NOT NULL THEN [
            list_avg([vector[i]::DOUBLE FOR vector IN {vectors}])
            FOR i IN range(1, len({vectors}[1]) + 1)
        ] END
    """


def with_tables(statement: str, **overrides: str) -> str:
    """Override input tables in ``statement`` with CTEs, which may read the original tables."""
    staging_ctes = [f"new_{name} AS ({query})" for name, query in overrides.items()]
    alias_ctes = [f"{name} AS (FROM new_{name})" for name in overrides]
    return f"WITH {', '.join(staging_ctes)} FROM (WITH {', '.join(alias_ctes)} FROM ({statement}))"
