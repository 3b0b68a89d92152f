-- uses: current_entities
WITH listed AS (
    SELECT entity_id AS process_id, json_extract(doc, '$.exchanges[*]') AS items
    FROM current_entities
    WHERE kind = 'processes'
), flat AS (
    SELECT process_id, seq::INT AS seq,
           e ->> '$.flow."@id"' AS flow_uuid,
           e ->> '$.flow.flowType' AS flow_type,
           e ->> '$.unit.name' AS unit,
           (e ->> 'amount')::DOUBLE AS amount,
           coalesce((e ->> 'isInput')::BOOLEAN, false) AS is_input,
           coalesce((e ->> 'isQuantitativeReference')::BOOLEAN, false) AS is_reference,
           e ->> '$.defaultProvider."@id"' AS provider_id,
           e ->> 'dqEntry' AS dq_entry
    FROM (SELECT process_id, generate_subscripts(items, 1) AS seq, unnest(items) AS e FROM listed)
)
SELECT *,
       if(count(*) FILTER (is_reference) OVER process = 1,
          amount / nullif(max(amount) FILTER (is_reference) OVER process, 0), NULL) AS per_unit
FROM flat
WINDOW process AS (PARTITION BY process_id)
