-- uses: current_entities
SELECT kind, entity_id, repo, make_timestamp(epoch_us(exported_at)) AS exported_at,
       doc ->> '$."@type"' AS entity_type, name, category,
       doc ->> 'version' AS version, doc ->> 'lastChange' AS last_change, n_versions
FROM current_entities
