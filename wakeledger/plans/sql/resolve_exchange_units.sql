-- uses: library_exchanges, unit_spellings
WITH flows AS (
    SELECT entity_id AS flow_uuid, json_extract(doc, '$.flowProperties[*]') AS items
    FROM current_entities WHERE kind = 'flows'
), measures AS (
    SELECT flow_uuid, p ->> '$.flowProperty."@id"' AS property_id, true AS measured,
           first((p ->> 'conversionFactor')::DOUBLE ORDER BY place) AS flow_factor
    FROM (SELECT flow_uuid, generate_subscripts(items, 1) AS place, unnest(items) AS p FROM flows)
    GROUP BY ALL
)
SELECT process_id, seq, unit_id, property_id,
       CASE WHEN unit_id IS NULL THEN 'unknown_unit'
            WHEN flows.flow_uuid IS NULL THEN 'unknown_flow'
            WHEN measured IS NULL THEN 'wrong_property'
            WHEN (factor != 0 AND flow_factor != 0) IS NOT TRUE THEN 'no_factor'
            ELSE 'ok' END AS status,
       if(status = 'ok', amount * factor / flow_factor, NULL) AS ref_amount
FROM library_exchanges
LEFT JOIN unit_spellings USING (unit)
LEFT JOIN flows USING (flow_uuid)
LEFT JOIN measures USING (flow_uuid, property_id)
