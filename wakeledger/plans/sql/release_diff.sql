-- uses: library_exchanges, exchange_table
WITH stored AS (
    SELECT process_id, flow_uuid, coalesce(sum(amount * if(unit = 'kg', 1000, 1)), 0) AS old_g
    FROM library_exchanges
    WHERE flow_type = 'ELEMENTARY_FLOW' AND NOT is_input AND unit IN ('g', 'kg')
      AND flow_uuid IS NOT NULL
    GROUP BY ALL
), released AS (
    SELECT process_id, flow_uuid, sum(amount) AS new_g
    FROM exchange_table
    WHERE flow_type = 'ELEMENTARY_FLOW'
    GROUP BY ALL
)
SELECT process_id, flow_uuid,
       CASE WHEN old_g IS NULL THEN 'added' WHEN new_g IS NULL THEN 'removed' ELSE 'both' END
           AS status,
       old_g, new_g, new_g / nullif(old_g, 0) AS ratio
FROM stored FULL JOIN released USING (process_id, flow_uuid)
WHERE process_id IN (SELECT process_id FROM process_identities)
  AND process_id IN (SELECT entity_id FROM current_entities WHERE kind = 'processes')
