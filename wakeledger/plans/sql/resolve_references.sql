-- uses: current_entities
SELECT field_group AS kind, field_name,
       count(entity_id) OVER (PARTITION BY field_group, field_name) AS n_matches,
       entity_id, doc ->> '$."@type"' AS entity_type, name, doc ->> 'version' AS version
FROM templates
LEFT JOIN current_entities e
    ON e.kind = field_group AND body = if(e.kind = 'locations', entity_id, name)
WHERE field_group IN ('sources', 'actors', 'dq_systems', 'locations')
QUALIFY row_number() OVER (PARTITION BY field_group, field_name ORDER BY entity_id) = 1
