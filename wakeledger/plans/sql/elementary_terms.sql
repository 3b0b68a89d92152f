-- uses: emission_rows
SELECT run_id, destination, origin, fuel, ship_type, subtype, zone, parent_zone, low_load,
       target_uuid AS flow_uuid,
       coalesce(target_name, pollutant) AS name,
       coalesce(target_context, source_context) AS context,
       zone_tag AS description,
       'ELEMENTARY_FLOW' AS flow_type, 'g' AS unit, false AS is_input,
       if(em_flag = 'primary', '(2;3;2;2;1)', '(3;4;2;2;1)') AS dqi,
       1000 * mass * coalesce(conversion_factor, 1) / nullif(tkm, 0) AS term
FROM emission_rows e
JOIN crosswalk ON source_name = pollutant AND source_unit = 'kg' AND source_context = e.context
WHERE pollutant <> 'BSFC' AND target_uuid IS NOT NULL
