-- uses: provider_chains
SELECT entity_id AS process_id,
       count(*) FILTER (provider_id <> entity_id AND hops = 1) AS n_direct,
       count(*) FILTER (provider_id <> entity_id) AS n_upstream,
       coalesce(max(hops) FILTER (provider_id <> entity_id), 0) AS depth,
       count(*) FILTER (provider_id = entity_id) > 0 AS in_loop
FROM current_entities LEFT JOIN provider_chains c ON c.process_id = entity_id
WHERE kind = 'processes'
GROUP BY entity_id
