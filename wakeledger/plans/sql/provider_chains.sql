-- uses: library_exchanges
WITH RECURSIVE links AS (
    SELECT DISTINCT process_id, provider_id
    FROM library_exchanges
    WHERE is_input
      AND provider_id IN (SELECT entity_id FROM current_entities WHERE kind = 'processes')
), chains (process_id, provider_id, hops) USING KEY (process_id, provider_id) AS (
    SELECT process_id, provider_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.process_id, l.provider_id, c.hops + 1
    FROM chains c
    JOIN links l ON l.process_id = c.provider_id
    ANTI JOIN recurring.chains known
        ON known.process_id = c.process_id AND known.provider_id = l.provider_id
)
SELECT * FROM chains
