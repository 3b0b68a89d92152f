-- uses: library_exchanges, flow_id_audit
WITH products AS (
    SELECT * FROM library_exchanges WHERE is_reference
    QUALIFY count(*) OVER (PARTITION BY process_id) = 1
), makers AS (
    SELECT flow_uuid, min(process_id) AS maker FROM products
    WHERE NOT is_input AND amount > 0 GROUP BY flow_uuid
)
SELECT process_id, seq, 'flow' AS repair, flow_uuid AS old_id, expected_id AS new_id
FROM library_exchanges JOIN flow_id_audit USING (flow_uuid)
WHERE is_duplicate
UNION ALL
SELECT process_id, seq, 'provider', provider_id, maker
FROM library_exchanges
ANTI JOIN current_entities ON kind = 'processes' AND entity_id = provider_id
LEFT JOIN makers USING (flow_uuid)
WHERE is_input AND flow_type = 'PRODUCT_FLOW'
