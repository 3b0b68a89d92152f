-- uses: emission_rows
WITH mapped AS (
    SELECT run_id, tkm, target_uuid AS flow_uuid,
           coalesce(target_name, pollutant) AS name,
           coalesce(target_context, e.context) AS context,
           coalesce(target_unit, 'kg') AS unit,
           mass * coalesce(conversion_factor, 1) AS part
    FROM emission_rows e
    LEFT JOIN crosswalk
        ON source_name = pollutant AND source_unit = 'kg' AND source_context = e.context
    WHERE pollutant <> 'BSFC'
)
SELECT run_id, flow_uuid, name, context, unit,
       coalesce(sum(part), 0) AS amount, amount / nullif(tkm, 0) AS per_tkm
FROM mapped
GROUP BY run_id, tkm, flow_uuid, name, context, unit
