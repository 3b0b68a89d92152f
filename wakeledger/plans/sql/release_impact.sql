-- uses: provider_chains, process_identities
WITH processes AS (
    SELECT entity_id AS process_id, repo FROM current_entities WHERE kind = 'processes'
), reached AS (
    SELECT * FROM provider_chains UNION ALL SELECT process_id, process_id, 0 FROM processes
)
SELECT process_id, repo, hops, provider_id AS nearest_id
FROM reached JOIN processes USING (process_id)
WHERE provider_id IN (SELECT process_id FROM process_identities)
QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY hops, provider_id) = 1
