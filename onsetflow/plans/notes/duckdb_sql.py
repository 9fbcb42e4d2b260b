"""DuckDB SQL equivalents of the note jobs."""

from onsetflow.plans.datasets.duckdb_sql import join_points_to_events_sql
from onsetflow.plans.duckdb_sql import ONSETS, QUARTER_HOUR, mean_vector
from onsetflow.plans.features.duckdb_sql import VITAL_GRID

_EMBEDDING_LIST = "list(embedding) FILTER (embedding IS NOT NULL) AS vectors"

NOTE_MEAN_POOLING = f"""
    WITH bins AS (
        SELECT stay_id, {QUARTER_HOUR} AS bin_start, count(*) AS n_notes,
            count(embedding) AS n_embedded, {_EMBEDDING_LIST}
        FROM notes
        WHERE stay_id IS NOT NULL
        GROUP BY ALL
    )
    SELECT * EXCLUDE (vectors), {mean_vector("vectors")} AS embedding FROM bins
"""

NOTE_ATTENTION_POOLING = f"""
    WITH pairs AS (
        SELECT *, coalesce(salience, 0) AS logit,
            exp(logit - max(logit) OVER (PARTITION BY point_id)) AS mass
        FROM ({join_points_to_events_sql("FROM notes")})
        WHERE embedding IS NOT NULL
    ), pooled AS (
        SELECT point_id, count(*) AS n_notes,
            list([element::DOUBLE * mass FOR element IN embedding]) AS vectors,
            first(note_id ORDER BY logit DESC, note_id) AS top_note_id, 1 / sum(mass) AS top_weight
        FROM pairs
        GROUP BY point_id
    )
    SELECT point_id, n_notes,
        [mean * n_notes * top_weight FOR mean IN {mean_vector("vectors")}] AS embedding,
        top_note_id, top_weight
    FROM pooled
"""

MULTIMODAL_BINS = f"""
    WITH cells AS (
        SELECT g.* EXCLUDE (charttime, label), count(embedding) AS n_notes, {_EMBEDDING_LIST}
        FROM ({VITAL_GRID}) g LEFT JOIN notes n ON n.stay_id = g.stay_id
            AND n.charttime >= g.charttime AND n.charttime < g.charttime + INTERVAL 15 MINUTE
        WHERE minutes_from_onset < 0
        GROUP BY ALL
    )
    SELECT * EXCLUDE (vectors), {mean_vector("vectors")} AS note_embedding FROM cells
"""

NOTE_SECTIONS = """
    WITH lines AS (
        SELECT note_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT note_id, string_split(text, chr(10)) AS parts FROM notes)
    ), headed AS (
        SELECT *, nullif(regexp_extract(line, '^([A-Z][A-Z ]*):', 1), '') AS title FROM lines
    ), numbered AS (
        SELECT *, count(title) OVER (PARTITION BY note_id ORDER BY line_no)::INT AS section_no,
            if(title IS NULL, line, line[len(title) + 2:]) AS rest
        FROM headed
    )
    SELECT note_id, section_no, trim(max(title), ' ') AS heading,
        trim(string_agg(rest, chr(10) ORDER BY line_no), ' ' || chr(9) || chr(10) || chr(13))
            AS body
    FROM numbered
    GROUP BY note_id, section_no
    HAVING section_no > 0 OR body <> ''
"""

NOTE_SEGMENT_ENCODING = rf"""
    WITH pieces AS (
        SELECT note_id, section_no, generate_subscripts(parts, 1) AS place,
            trim(unnest(parts), ' ' || chr(9) || chr(10) || chr(13)) AS phrase
        FROM (
            SELECT *, regexp_extract_all(body, '(?s).*?(?:[.!?][ \t\r\n]|$)') AS parts
            FROM ({NOTE_SECTIONS})
        )
    ), segments AS (
        SELECT note_id, section_no, phrase, regexp_extract_all(lower(phrase), '\pL+') AS words,
            row_number() OVER (PARTITION BY note_id ORDER BY section_no, place)::INT AS segment_no
        FROM pieces
        WHERE phrase <> ''
    ), known AS (
        SELECT note_id, segment_no, list(vector) AS vectors
        FROM (SELECT note_id, segment_no, unnest(words) AS word FROM segments)
            JOIN word_vectors USING (word)
        GROUP BY ALL
    )
    SELECT note_id, segment_no, section_no, phrase, len(words) AS n_words,
        coalesce(len(vectors), 0) AS n_known, {mean_vector("vectors")} AS embedding
    FROM segments LEFT JOIN known USING (note_id, segment_no)
"""

NOTE_PHRASE_CONTRAST = rf"""
    WITH labelled AS (
        SELECT note_id, onset_time IS NOT NULL AS positive,
            regexp_extract_all(lower(text), '\pL+') AS words
        FROM notes LEFT JOIN ({ONSETS}) USING (stay_id)
        WHERE stay_id IS NOT NULL
            AND coalesce(charttime BETWEEN onset_time - INTERVAL 12 HOUR AND onset_time, true)
    ), counts AS (
        SELECT words[i] || ' ' || words[i + 1] AS phrase,
            count(DISTINCT note_id) FILTER (positive) AS n_positive,
            count(DISTINCT note_id) FILTER (NOT positive) AS n_negative
        FROM (SELECT *, unnest(range(1, len(words))) AS i FROM labelled)
        GROUP BY phrase
    )
    SELECT counts.*, ((n_positive + 0.5) / (p - n_positive + 0.5))
        / ((n_negative + 0.5) / (n - n_negative + 0.5)) AS odds_ratio
    FROM counts, (SELECT count_if(positive) AS p, count_if(NOT positive) AS n FROM labelled)
    WHERE n_positive + n_negative >= 5
"""
