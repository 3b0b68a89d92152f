-- uses: publish_dataset, current_entities
SELECT kind, entity_id, if(repo IS NULL, 'inserted', 'overwritten') AS action, p.name, n_exchanges
FROM publish_dataset p LEFT JOIN current_entities USING (kind, entity_id)
UNION ALL
SELECT kind, entity_id, 'kept', name, coalesce(json_array_length(doc, '$.exchanges'), 0)::BIGINT
FROM current_entities ANTI JOIN publish_dataset USING (kind, entity_id)
