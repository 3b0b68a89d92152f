-- uses: library_exchanges
WITH processes AS (
    SELECT entity_id AS process_id, doc FROM current_entities WHERE kind = 'processes'
)
SELECT process_id, 'flows' AS kind, flow_uuid AS entity_id FROM library_exchanges
UNION ALL
SELECT process_id, 'processes', provider_id FROM library_exchanges
UNION ALL
SELECT process_id, 'locations', doc ->> '$.location."@id"' FROM processes
UNION ALL
SELECT process_id, 'actors', doc ->> '$.processDocumentation.dataDocumentor."@id"' FROM processes
UNION ALL
SELECT process_id, 'sources', unnest(doc ->> '$.processDocumentation.sources[*]."@id"')
FROM processes
