"""DuckDB reference queries for the exact corpus jobs, using naive joins suited to small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

BENCHMARK_OVERLAP = f"""
    WITH texts AS (
        SELECT doc_id, {_ALPHANUMERIC_TOKENS} FROM documents
    ), items AS (
        SELECT item_id, {_ALPHANUMERIC_TOKENS}, least(len(words), 10) AS size FROM benchmark WHERE size > 0
    ), windows AS (
        SELECT item_id,
            unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items
    ), runs AS (
        SELECT doc_id, size, unnest(range(1, len(words) + 1)) AS place,
            unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS run
        FROM texts, (SELECT DISTINCT size FROM items)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(run))) AS word
        FROM runs JOIN windows USING (run)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
        ]) AS shingles, len(shingles) AS size
        FROM (SELECT doc_id, {_WHITESPACE_TOKENS} FROM documents)
    ), postings AS (
        SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reachable AS (
        SELECT doc_id, size, doc_id AS other FROM sets
        UNION
        SELECT doc_id, size, target FROM reachable JOIN links ON other = source
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reachable
    GROUP BY doc_id, size
"""
