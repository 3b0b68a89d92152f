-- uses: process_references
SELECT process_id, kind AS target_kind, entity_id AS target_id, count(*) AS n_refs,
       if(received IS NULL, 'absent', 'unreadable') AS reason
FROM process_references
ANTI JOIN current_entities USING (kind, entity_id)
LEFT JOIN (SELECT DISTINCT kind, entity_id, 1 AS received FROM entities) USING (kind, entity_id)
WHERE entity_id IS NOT NULL
GROUP BY ALL
