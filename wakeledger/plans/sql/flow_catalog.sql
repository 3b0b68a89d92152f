-- uses: exchange_table, bridge_processes, current_entities
WITH used AS (
    SELECT flow_uuid, min(name) AS name, min(context) AS category, min(flow_type) AS flow_type,
           count(*) AS n_exchanges
    FROM (SELECT * FROM exchange_table UNION ALL BY NAME SELECT * FROM bridge_processes)
    GROUP BY flow_uuid
), linked AS (
    SELECT flow_uuid FROM fuel_links WHERE flow_uuid IS NOT NULL
)
SELECT used.*,
       entity_id IS NULL AS is_new,
       replaced,
       if(replaced, coalesce(json_array_length(doc, '$.flowProperties'), 0), 1)::INT AS n_properties
FROM used
JOIN (
    SELECT flow_uuid,
           flow_uuid IN (SELECT flow_uuid FROM linked)
               AND NOT EXISTS (SELECT 1 FROM linked ANTI JOIN used USING (flow_uuid)) AS replaced
    FROM used
) USING (flow_uuid)
LEFT JOIN current_entities ON kind = 'flows' AND entity_id = flow_uuid
