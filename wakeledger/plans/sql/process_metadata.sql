-- uses: process_attributes
WITH valued AS (
    SELECT process_id, [
        ['[SHIP DESCRIPTION]', regexp_replace(body, '[\s\pZ]+$', '')],
        ['[SHIP_TYPE]', array_to_string(
            [upper(s[1]) || lower(s[2:]) FOR s IN regexp_extract_all(ship_type, '\pL+|\PL+')], '')],
        ['[FUEL]', fuel],
        ['[PORT]', origin],
        ['[DESTINATION]', destination],
        ['[Capacity (metric tons)]', capacity_t::VARCHAR],
        ['[Subtype]', subtype],
        ['[Utilization]', (utilization * 100)::VARCHAR],
        ['[ANCH_TIME]', '6.5'],
        ['[ORIGIN_MANEUV_SPEED]', '5.5'],
        ['[DEST_MANEUV_SPEED]', '3'],
        ['[SM_COASTAL]', '1.1'],
        ['[SM_OPEN]', '1.15'],
        ['[YEAR]', '2023']
    ] AS pairs
    FROM process_attributes
    LEFT JOIN (SELECT * FROM templates WHERE field_group = 'ship_description')
        ON field_name = lower(regexp_replace(replace(ship_type, ',', ''), '[^A-Za-z0-9]', '_', 'g'))
), to_render AS (
    SELECT *, unnest((SELECT list(t) FROM templates t WHERE field_group = 'text')) AS template
    FROM valued
)
SELECT process_id, template.field_name AS field_name,
       list_reduce(
           [[template.body]] || pairs,
           lambda done, pair: [replace(done[1], pair[1], coalesce(pair[2], pair[1]))]
       )[1] AS rendered
FROM to_render
