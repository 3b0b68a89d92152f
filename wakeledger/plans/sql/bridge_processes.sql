-- uses: fuel_links, fuel_inputs
WITH hashed AS (
    SELECT l.*, source_unit, bridge_flow_name,
           [md5(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(lower(p)))
            FOR p IN [trim(bridge_flow_name, ' '), 'bridge/' || sha256(fuel)]] AS hs
    FROM fuel_map JOIN fuel_links l ON fuel = source_name
    WHERE bridge AND bridge_flow_name IS NOT NULL AND fuel IN (SELECT fuel FROM fuel_inputs)
), bridged AS (
    SELECT *,
           [concat_ws('-', h[1:8], h[9:12], '3' || h[14:16],
                      translate(h[17], '0123456789abcdef', '89ab89ab89ab89ab') || h[18:20],
                      h[21:32]) FOR h IN hs] AS ids
    FROM hashed
)
SELECT fuel, true AS is_input, ids[2] AS process_id, flow_uuid, name, context,
       'PRODUCT_FLOW' AS flow_type, unit, conversion_factor AS amount, provider_id
FROM bridged
UNION ALL
SELECT fuel, false, ids[2], ids[1], bridge_flow_name, NULL, 'PRODUCT_FLOW', source_unit, 1, NULL
FROM bridged
