"""DuckDB SQL reference implementations of three corpus jobs, used to verify them in tests. Not designed to scale."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS one ON one.doc_id = shared.doc_id JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT page_id, payload,
        CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS MATERIALIZED (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
    QUALIFY place + 19 <= n_words
),
repeats AS (
    SELECT doc_id, place, row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen FROM windows
),
judged AS (
    SELECT doc_id, place, word,
        bool_or(coalesce(seen, false)) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
