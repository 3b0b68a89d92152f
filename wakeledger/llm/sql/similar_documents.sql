WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, two.doc_id AS other, count(*) AS n_common
    FROM shingles one JOIN shingles two ON one.shingle = two.shingle AND one.doc_id != two.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes two ON two.doc_id = other
    WHERE 100 * n_common >= 85 * (one.n_shingles + two.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
