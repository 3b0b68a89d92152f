-- uses: process_references, fuel_links, resolve_references
WITH RECURSIVE refs (from_kind, from_id, kind, entity_id) AS (
    SELECT 'processes', * FROM process_references
    UNION
    SELECT kind, entity_id, 'sources', doc ->> '$.source."@id"'
    FROM current_entities WHERE kind = 'dq_systems'
), roots AS (
    SELECT kind, entity_id FROM resolve_references
    UNION
    SELECT unnest(['flows', 'processes']), unnest([flow_uuid, provider_id]) FROM fuel_links
), reached (kind, entity_id, hops) USING KEY (kind, entity_id) AS (
    SELECT kind, entity_id, 0 FROM roots WHERE entity_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT refs.kind, refs.entity_id, hops + 1
    FROM reached JOIN refs ON from_kind = reached.kind AND from_id = reached.entity_id
    ANTI JOIN recurring.reached met ON met.kind = refs.kind AND met.entity_id = refs.entity_id
    WHERE refs.entity_id IS NOT NULL
)
SELECT kind, entity_id, hops, doc IS NOT NULL AS found, repo, name, doc ->> 'version' AS version
FROM reached LEFT JOIN current_entities USING (kind, entity_id)
