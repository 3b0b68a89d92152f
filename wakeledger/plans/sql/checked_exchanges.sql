-- uses: exchange_terms, process_identities
WITH summed AS (
    SELECT destination, origin, fuel, ship_type, subtype, flow_uuid, name, context, description,
           flow_type, unit, is_input, provider_id, dqi,
           coalesce(sum(term), 0) AS exact, bool_or(term IS NULL) AS is_undefined
    FROM exchange_terms
    GROUP BY ALL
), scaled AS (
    SELECT *, pow(10, 3 - floor(log10(nullif(abs(exact), 0)))) AS scale FROM summed
)
SELECT destination, origin, fuel, ship_type, subtype, process_id, s.flow_uuid, name, context,
       description, flow_type, unit, false AS is_reference, is_input, provider_id, dqi,
       coalesce(round_even(exact * scale, 0) / scale, 0) AS amount, is_undefined
FROM scaled s JOIN process_identities USING (destination, origin, fuel, ship_type, subtype)
UNION ALL
SELECT destination, origin, fuel, ship_type, subtype, process_id, flow_uuid, flow_name,
       'Technosphere Flows / 48-49: Transportation and Warehousing'
           || ' / 4831: Deep Sea, Coastal, and Great Lakes Water Transportation',
       '', 'PRODUCT_FLOW', 't*km', true, false, NULL, '', 1, false
FROM process_identities
