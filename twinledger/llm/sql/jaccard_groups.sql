WITH RECURSIVE texts AS (
    SELECT doc_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, text, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles, len(shingles) AS n_shingles
    FROM texts
), members AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached (origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT origin, partner FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS original_id
FROM sets
