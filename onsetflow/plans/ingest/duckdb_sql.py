"""DuckDB SQL equivalents of the ingest jobs."""

from onsetflow.plans.duckdb_sql import ONSETS
from onsetflow.sources.schemas import SCHEMAS

COHORT_CSV_IMPORT = r"""
    WITH fields AS (
        SELECT line_id, trim(stay_id, ' ') AS id, trim(sofa_time, ' ') AS moment FROM cohort_csv
    ), typed AS (
        SELECT line_id,
            if(regexp_full_match(id, '[+-]?\d+'), try_cast(id AS BIGINT), NULL) AS stay_id,
            CASE WHEN moment NOT LIKE '0000%' AND regexp_full_match(
                moment, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?( UTC)?)?'
            ) THEN try_cast(replace(moment, ' UTC', '') AS TIMESTAMP) END AS sofa_time
        FROM fields
    )
    SELECT *,
        CASE WHEN stay_id IS NULL THEN 'bad_stay_id'
            WHEN sofa_time IS NULL THEN 'bad_sofa_time' ELSE 'ok' END AS status
    FROM typed
"""

IMPORTED_ONSETS = f"""
    SELECT stay_id, min(sofa_time) AS sofa_time
    FROM ({COHORT_CSV_IMPORT})
    WHERE status = 'ok'
    GROUP BY stay_id
"""

COHORT_CSV_UPSERT = f"""
    SELECT stay_id, coalesce(d.sofa_time, onset_time) AS sofa_time, onset_time AS previous_time,
        CASE WHEN onset_time IS NULL THEN 'inserted'
            WHEN d.sofa_time <> onset_time THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({ONSETS}) FULL JOIN ({IMPORTED_ONSETS}) d USING (stay_id)
"""

SOURCE_FILES_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count(t.{column}) AS n_null, count(DISTINCT t.{column}) AS n_distinct
    FROM {table} t
    """
    for table in ("antibiotic", "microbiologyevents", "sofa", "chartevents")
    for column in SCHEMAS[table].names
)

_FAILURE_CONDITIONS = {
    "antibiotic_no_start": ("antibiotic", "starttime IS NULL"),
    "antibiotic_backwards": ("antibiotic", "stoptime < starttime"),
    "specimen_conflict": (
        "microbiologyevents",
        """micro_specimen_id IN (
            SELECT micro_specimen_id FROM microbiologyevents GROUP BY 1
            HAVING 1 < greatest(
                count(DISTINCT subject_id), count(DISTINCT hadm_id), count(DISTINCT chartdate),
                count(DISTINCT charttime), count(DISTINCT spec_type_desc)
            )
        )""",
    ),
    "sofa_total": (
        "sofa",
        """sofa_24hours IS DISTINCT FROM list_sum([
            0, respiration_24hours, coagulation_24hours, liver_24hours,
            cardiovascular_24hours, cns_24hours, renal_24hours
        ])""",
    ),
    "chart_unknown_stay": (
        "chartevents",
        "stay_id NOT IN (SELECT stay_id FROM icustays)",
    ),
    "chart_outside_stay": (
        "chartevents LEFT JOIN icustays USING (stay_id)",
        "charttime < intime OR charttime > outtime",
    ),
    "cohort_unusable": (
        "cohort",
        "stay_id IS NULL OR sofa_time IS NULL OR stay_id NOT IN (SELECT stay_id FROM icustays)",
    ),
    "cohort_repeated_stay": (
        "cohort",
        "count(stay_id) OVER (PARTITION BY stay_id) > 1",
    ),
}

INPUT_VALIDATION_REPORT = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) AS n_checked, count(*) FILTER (fails) AS n_failed
    FROM (SELECT {condition} AS fails FROM {from_clause})
    """ for rule, (from_clause, condition) in _FAILURE_CONDITIONS.items())
