-- uses: current_entities
WITH listed AS (
    SELECT entity_id AS flow_uuid, json_extract(doc, '$.flowProperties[*]') AS items
    FROM current_entities
    WHERE kind = 'flows'
), flat AS (
    SELECT flow_uuid, seq::INT AS seq,
           p ->> '$.flowProperty.name' AS property_name,
           p ->> '$.flowProperty.refUnit' AS unit,
           (p ->> 'conversionFactor')::DOUBLE AS factor,
           coalesce((p ->> 'isRefFlowProperty')::BOOLEAN, false) AS is_reference
    FROM (SELECT flow_uuid, generate_subscripts(items, 1) AS seq, unnest(items) AS p FROM listed)
)
SELECT flat.*, factor / nullif(mass, 0) AS per_kg
FROM flat
LEFT JOIN (
    SELECT flow_uuid, first(factor ORDER BY seq) AS mass FROM flat WHERE unit = 'kg' GROUP BY ALL
) USING (flow_uuid)
