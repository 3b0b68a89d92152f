-- uses: library_exchanges
WITH flows AS (
    SELECT * FROM current_entities WHERE kind = 'flows'
), hashed AS (
    SELECT entity_id AS flow_uuid, name,
           trim(name, ' ') || '/' || trim(category[instr(category, '/') + 1:], ' ') || '/kg' AS path,
           md5(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(lower(path))) AS h
    FROM flows
    WHERE (doc ->> 'flowType') = 'ELEMENTARY_FLOW' AND name IS NOT NULL AND contains(category, '/')
), expected AS (
    SELECT flow_uuid, name,
           concat_ws('-', h[1:8], h[9:12], '3' || h[14:16],
                     translate(h[17], '0123456789abcdef', '89ab89ab89ab89ab') || h[18:20],
                     h[21:32]) AS expected_id
    FROM hashed
)
SELECT *,
       expected_id IN (SELECT entity_id FROM flows) AS is_duplicate,
       (SELECT count(*) FROM library_exchanges l WHERE l.flow_uuid = e.flow_uuid) AS n_exchanges
FROM expected e
WHERE flow_uuid <> expected_id
