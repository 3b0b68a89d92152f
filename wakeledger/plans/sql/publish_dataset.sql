-- uses: process_names, process_totals, flow_catalog, resolve_references
SELECT 'processes' AS kind, process_id AS entity_id, name, n_exchanges
FROM process_names JOIN process_totals USING (process_id)
UNION
SELECT 'flows', flow_uuid, if(replaced, e.name, c.name), 0
FROM flow_catalog c LEFT JOIN current_entities e ON kind = 'flows' AND entity_id = flow_uuid
UNION
SELECT kind, entity_id, name, 0 FROM resolve_references WHERE entity_id IS NOT NULL
