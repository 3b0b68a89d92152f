-- uses: library_exchanges, process_identities
SELECT entity_id AS process_id, repo, name,
       doc ->> '$.processDocumentation.validUntil' AS valid_until,
       (SELECT count(DISTINCT l.process_id) FROM library_exchanges l
        WHERE is_input AND provider_id = entity_id AND l.process_id <> entity_id) AS n_users
FROM current_entities
WHERE kind = 'processes' AND starts_with(name, 'Transport, ')
  AND entity_id NOT IN (SELECT process_id FROM process_identities)
