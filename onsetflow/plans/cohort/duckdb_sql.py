"""DuckDB SQL reference implementations of the cohort jobs."""

from onsetflow.codes import ORGANS
from onsetflow.plans.duckdb_sql import ONSETS, READINGS, hours_between, with_tables

_ORGAN_SCORE_COLUMNS = ", ".join(f"{organ}_24hours AS {organ}" for organ in ORGANS)
_SYSTEMIC_ORDERS = "FROM antibiotic WHERE upper(trim(route, ' ')) IN ('IV', 'IM', 'PO')"
_BLOOD_CULTURE_RESULTS = (
    "FROM microbiologyevents WHERE upper(trim(spec_type_desc, ' ')) = 'BLOOD CULTURE'"
)
_TIMELY_RESULTS = """
    FROM microbiologyevents WHERE storetime IS NULL OR storetime <= chartdate + INTERVAL 48 HOUR
"""

SPECIMEN_COLLAPSE = """
    SELECT micro_specimen_id, max(COLUMNS(['subject_id', 'hadm_id'])),
        max(chartdate)::DATE AS chartdate, max(COLUMNS(['charttime', 'spec_type_desc'])),
        (count(*) FILTER (org_name <> '' AND org_itemid <> 90856) > 0)::INT AS positive_culture
    FROM microbiologyevents
    GROUP BY micro_specimen_id
"""

# The prior and next candidate cultures for each antibiotic start, sorted by match priority.
_CULTURE_LISTS = f"""
    WITH pairs AS (
        SELECT subject_id, starttime, micro_specimen_id, chartdate, charttime,
            {hours_between("charttime", "starttime")} AS hours_ago,
            starttime::DATE - chartdate AS days_ago,
            coalesce(hours_ago > 0 AND hours_ago <= 72, days_ago BETWEEN 0 AND 3) AS is_prior,
            coalesce(hours_ago < 0 AND hours_ago >= -24, days_ago BETWEEN -1 AND 0) AS is_next,
            struct_pack(
                id := micro_specimen_id, taken := coalesce(charttime, chartdate::TIMESTAMP),
                kind := spec_type_desc, grew := positive_culture
            ) AS culture
        FROM (SELECT DISTINCT subject_id, starttime FROM antibiotic WHERE starttime IS NOT NULL)
        LEFT JOIN ({SPECIMEN_COLLAPSE}) USING (subject_id)
    )
    SELECT subject_id, starttime,
        list(culture ORDER BY chartdate, charttime NULLS LAST, micro_specimen_id)
            FILTER (is_prior) AS priors,
        list(culture ORDER BY chartdate, charttime NULLS LAST, micro_specimen_id)
            FILTER (is_next) AS nexts
    FROM pairs
    GROUP BY subject_id, starttime
"""

CULTURE_MATCH_CANDIDATES = f"""
    SELECT subject_id, starttime AS antibiotic_time,
        coalesce(len(priors), 0) AS n_prior, coalesce(len(nexts), 0) AS n_next,
        priors[1].id AS prior_specimen_id, nexts[1].id AS next_specimen_id
    FROM ({_CULTURE_LISTS})
"""

SUSPECTED_INFECTION = f"""
    WITH matched AS (
        SELECT *, coalesce(priors[1].kind, nexts[1].kind) AS specimen
        FROM antibiotic LEFT JOIN ({_CULTURE_LISTS}) USING (subject_id, starttime)
    )
    SELECT subject_id, stay_id, hadm_id,
        row_number() OVER (
            PARTITION BY subject_id
            ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST, antibiotic, hadm_id,
                stay_id NULLS FIRST, route NULLS FIRST
        ) AS ab_id,
        antibiotic, route, starttime AS antibiotic_time,
        (specimen IS NOT NULL)::INT AS suspected_infection,
        if(specimen IS NULL, NULL, coalesce(priors[1].taken, starttime))
            AS suspected_infection_time,
        coalesce(priors[1].taken, nexts[1].taken) AS culture_time,
        specimen,
        coalesce(priors[1].grew, nexts[1].grew) AS positive_culture
    FROM matched
"""

ORGAN_DYSFUNCTION = f"""
    SELECT stay_id, starttime, endtime, {_ORGAN_SCORE_COLUMNS}, sofa_24hours AS sofa_score
    FROM sofa WHERE sofa_24hours >= 2
"""


def _build_cohort_sql(min_score: int, before_hours: int, after_hours: int) -> str:
    """Build the cohort query. Expects a table or CTE named ``suspicion``."""
    return f"""
        SELECT DISTINCT ON (stay_id)
            subject_id, stay_id, antibiotic_time, culture_time, suspected_infection_time,
            endtime AS sofa_time, sofa_24hours AS sofa_score, {_ORGAN_SCORE_COLUMNS}, true AS sepsis3
        FROM suspicion JOIN sofa USING (stay_id)
        WHERE sofa_24hours >= {min_score}
            AND {hours_between("suspected_infection_time", "endtime")}
                BETWEEN -{before_hours} AND {after_hours}
        ORDER BY suspected_infection_time, antibiotic_time, culture_time, endtime, ab_id,
            starttime, subject_id
    """


ONSET_COHORT = (
    f"WITH suspicion AS ({SUSPECTED_INFECTION}) {_build_cohort_sql(2, 48, 24)}"
)

BLOOD_SYSTEMIC_ONSET_COHORT = with_tables(
    ONSET_COHORT, antibiotic=_SYSTEMIC_ORDERS, microbiologyevents=_BLOOD_CULTURE_RESULTS
)

SUSPICION_SCORE_WINDOWS = f"""
    SELECT s.stay_id, suspected_infection_time, count(sofa_24hours) AS n_scores,
        count(*) FILTER (sofa_24hours >= 2) AS n_qualifying,
        min(endtime) FILTER (sofa_24hours >= 2) AS first_qualifying_time,
        max(sofa_24hours) AS peak_score,
        first(endtime ORDER BY sofa_24hours DESC, endtime) AS peak_time
    FROM (SELECT DISTINCT stay_id, suspected_infection_time FROM ({SUSPECTED_INFECTION})) s
    LEFT JOIN sofa ON sofa.stay_id = s.stay_id AND sofa_24hours IS NOT NULL
        AND {hours_between("suspected_infection_time", "endtime")} BETWEEN -48 AND 24
    WHERE s.stay_id IS NOT NULL AND suspected_infection_time IS NOT NULL
    GROUP BY ALL
"""

_RULE_SUMMARIES = " UNION ALL ".join(f"""
    SELECT {score} AS min_score, {before} AS before_hours, {after} AS after_hours,
        count(*) AS n_stays, count(*) FILTER (c.sofa_time = usual.sofa_time) AS n_same_onset,
        avg({hours_between("c.suspected_infection_time", "c.sofa_time")})
            AS mean_hours_after_suspicion
    FROM ({_build_cohort_sql(score, before, after)}) c LEFT JOIN usual USING (stay_id)
    """ for score in (2, 3, 4) for before, after in ((48, 24), (24, 12), (6, 6)))

ONSET_RULE_SENSITIVITY = f"""
    WITH suspicion AS ({SUSPECTED_INFECTION}), usual AS ({_build_cohort_sql(2, 48, 24)}) {_RULE_SUMMARIES}
"""

COHORT_RECONCILIATION = f"""
    SELECT stay_id, sofa_time AS derived_time, onset_time AS supplied_time,
        CASE WHEN sofa_time = onset_time THEN 'same' WHEN sofa_time <> onset_time THEN 'different'
            WHEN onset_time IS NULL THEN 'derived_only' ELSE 'supplied_only' END AS status,
        {hours_between("sofa_time", "onset_time")} AS hours_apart
    FROM ({ONSET_COHORT}) FULL JOIN ({ONSETS}) USING (stay_id)
"""

_STEP_COUNTS = " UNION ALL ".join(
    f"""
    SELECT {number} AS step_no, '{step}' AS step, count(*) AS n_stays,
        count(DISTINCT subject_id) AS n_patients
    FROM step_{number}
    """
    for number, step in enumerate(
        ("all_stays", "antibiotic", "suspected", "onset", "vitals"), 1
    )
)

COHORT_ATTRITION = f"""
    WITH step_1 AS (SELECT stay_id, subject_id FROM icustays),
    step_2 AS (FROM step_1 SEMI JOIN antibiotic USING (stay_id)),
    step_3 AS (
        FROM step_2
        SEMI JOIN (FROM ({SUSPECTED_INFECTION}) WHERE suspected_infection = 1) USING (stay_id)
    ),
    step_4 AS (FROM step_3 JOIN (SELECT stay_id, sofa_time FROM ({ONSET_COHORT})) USING (stay_id)),
    step_5 AS (
        FROM step_4 s SEMI JOIN ({READINGS}) r ON r.stay_id = s.stay_id
            AND charttime BETWEEN sofa_time - INTERVAL 12 HOUR AND sofa_time
    )
    {_STEP_COUNTS}
"""

ONSET_INCIDENCE = f"""
    WITH stays AS (
        SELECT coalesce(careunit, 'unknown') AS unit, strftime(intime, '%Y-%m') AS admitted,
            {hours_between("intime", "sofa_time")} AS delay
        FROM icustays LEFT JOIN ({ONSET_COHORT}) USING (stay_id)
    )
    SELECT CASE WHEN unit IS NULL THEN 'total' WHEN admitted IS NULL THEN 'unit'
            ELSE 'unit_month' END AS level,
        coalesce(unit, 'all') AS careunit, coalesce(admitted, 'all') AS admit_month,
        count(*) AS n_stays, count(delay) AS n_onsets, count(delay) / count(*) AS onset_rate,
        median(delay) AS median_hours_to_onset
    FROM stays
    GROUP BY ROLLUP (unit, admitted)
    HAVING count(*) > 0
"""

POST_ONSET_ORGAN_COURSE = f"""
    WITH scores AS (
        SELECT *, {hours_between("onset_time", "endtime")} AS since
        FROM ({ONSETS}) LEFT JOIN (FROM sofa WHERE sofa_24hours IS NOT NULL) USING (stay_id)
    )
    SELECT stay_id, onset_time,
        last(sofa_24hours ORDER BY endtime, starttime) FILTER (since <= 0) AS onset_score,
        max(sofa_24hours) FILTER (ceil(since / 24) = 1) AS peak_day1,
        max(sofa_24hours) FILTER (ceil(since / 24) = 2) AS peak_day2,
        max(sofa_24hours) FILTER (ceil(since / 24) = 3) AS peak_day3,
        (greatest(peak_day1, peak_day2, peak_day3) >= onset_score + 2)::INT AS worsened
    FROM scores
    GROUP BY stay_id, onset_time
"""

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

ORGAN_DYSFUNCTION_EPISODES = f"""
    WITH marked AS (
        SELECT *, starttime <= max(endtime) OVER (
            PARTITION BY stay_id ORDER BY starttime, endtime {_PRECEDING_ROWS_FRAME}
        ) AS continues
        FROM ({ORGAN_DYSFUNCTION})
    ), numbered AS (
        SELECT *, count(*) FILTER (continues IS NOT TRUE)
            OVER (PARTITION BY stay_id ORDER BY starttime, endtime) AS episode_no
        FROM marked
    )
    SELECT stay_id, episode_no, min(starttime) AS episode_start, max(endtime) AS episode_end,
        count(*) AS n_intervals, max(sofa_score) AS peak_score
    FROM numbered
    GROUP BY ALL
"""

ANTIBIOTIC_INITIATIONS = f"""
    WITH doses AS (
        SELECT DISTINCT subject_id, lower(trim(antibiotic, ' ')) AS drug, starttime,
            if(stoptime > starttime, stoptime, starttime) AS endtime
        FROM ({_SYSTEMIC_ORDERS})
        WHERE starttime IS NOT NULL
    ), openings AS (
        SELECT DISTINCT subject_id, starttime AS initiation_time
        FROM doses d ANTI JOIN doses earlier ON earlier.subject_id = d.subject_id
            AND earlier.starttime < d.starttime
            AND d.starttime <= earlier.endtime + INTERVAL 24 HOUR
    )
    SELECT d.subject_id,
        row_number() OVER (PARTITION BY d.subject_id ORDER BY initiation_time) AS course_no,
        initiation_time, max(endtime) AS course_end, count(*) AS n_orders,
        count(DISTINCT drug) AS n_drugs
    FROM doses d ASOF JOIN openings o ON d.subject_id = o.subject_id
        AND starttime >= initiation_time
    GROUP BY d.subject_id, initiation_time
"""

SUSPICION_REFRESH = f"""
    SELECT updated.*, updated IS DISTINCT FROM first_load AS changed
    FROM ({SUSPECTED_INFECTION}) updated
    JOIN ({with_tables(SUSPECTED_INFECTION, microbiologyevents=_TIMELY_RESULTS)}) first_load
        USING (subject_id, ab_id)
"""

ONSET_COHORT_REFRESH = f"""
    SELECT stay_id, o.sofa_time AS old_sofa_time, n.sofa_time AS new_sofa_time,
        o.suspected_infection_time AS old_suspected_infection_time,
        n.suspected_infection_time AS new_suspected_infection_time,
        CASE WHEN o.sofa_time IS NULL THEN 'inserted' WHEN n.sofa_time IS NULL THEN 'deleted'
            WHEN o.sofa_time = n.sofa_time
                AND o.suspected_infection_time = n.suspected_infection_time THEN 'unchanged'
            ELSE 'updated' END AS action
    FROM ({with_tables(ONSET_COHORT, microbiologyevents=_TIMELY_RESULTS)}) o
    FULL JOIN ({ONSET_COHORT}) n USING (stay_id)
"""
