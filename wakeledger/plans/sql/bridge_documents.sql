-- uses: bridge_processes, unit_spellings
WITH sides AS (
    SELECT * FROM bridge_processes LEFT JOIN unit_spellings USING (unit)
)
SELECT fuel, process_id, 'Bridge; ' || fuel AS name, 2::BIGINT AS n_exchanges,
       made.flow_uuid AS output_flow, made.unit_id AS output_unit_id,
       used.flow_uuid AS input_flow, used.unit_id AS input_unit_id,
       used.amount AS input_amount, used.provider_id
FROM sides made JOIN sides used USING (fuel, process_id)
WHERE used.is_input AND NOT made.is_input
