-- uses: emission_rows, fuel_links
SELECT run_id, destination, origin, fuel, ship_type, subtype, zone, parent_zone, low_load,
       flow_uuid, name, l.context, '' AS description, 'PRODUCT_FLOW' AS flow_type, unit,
       true AS is_input, provider_id, '(3;3;2;2;1)' AS dqi,
       mass * conversion_factor / nullif(tkm, 0) AS term
FROM emission_rows JOIN fuel_links l USING (fuel)
WHERE pollutant = 'BSFC' AND flow_uuid IS NOT NULL
