-- uses: library_exchanges
WITH flows AS (
    SELECT entity_id, name,
           if(contains(category, '/'), category[instr(category, '/') + 1:], NULL) AS context
    FROM current_entities
    WHERE kind = 'flows'
)
SELECT target_uuid, count(*) AS n_entries, name AS library_name,
       CASE WHEN entity_id IS NULL THEN 'missing'
            WHEN count(target_name) FILTER (target_name IS DISTINCT FROM name) > 0 THEN 'renamed'
            WHEN count(target_context) FILTER (target_context IS DISTINCT FROM context) > 0
                THEN 'moved'
            ELSE 'ok'
       END AS status,
       (SELECT count(DISTINCT process_id) FROM library_exchanges WHERE flow_uuid = target_uuid)
           AS n_processes
FROM crosswalk LEFT JOIN flows ON entity_id = target_uuid
WHERE target_uuid IS NOT NULL
GROUP BY target_uuid, entity_id, name
