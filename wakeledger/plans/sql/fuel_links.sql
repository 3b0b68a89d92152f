-- uses: current_entities
SELECT source_name AS fuel,
       min(f.entity_id) AS flow_uuid,
       target_name AS name,
       first(f.category ORDER BY f.entity_id) AS context,
       target_unit AS unit,
       coalesce(m.conversion_factor, 1) AS conversion_factor,
       min(p.entity_id) AS provider_id
FROM fuel_map m
LEFT JOIN current_entities f ON f.kind = 'flows' AND f.repo = target_repo AND f.name = target_name
LEFT JOIN current_entities p ON p.kind = 'processes' AND p.repo = target_repo AND p.name = provider
GROUP BY source_name, target_name, target_unit, m.conversion_factor
