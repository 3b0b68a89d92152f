-- uses: process_names, process_totals, process_metadata, resolve_references
SELECT process_id, name,
       '48-49: Transportation and Warehousing'
           || ' / 4831: Deep Sea, Coastal, and Great Lakes Water Transportation' AS category,
       'GLO' AS location, '(4;2)' AS dq_entry,
       DATE '2023-01-01' AS valid_from, DATE '2023-12-31' AS valid_until,
       rendered AS description, n_exchanges, n_inputs,
       (SELECT count(DISTINCT entity_id) FROM resolve_references WHERE kind = 'sources')
           AS n_sources,
       elementary_g
FROM process_names
JOIN process_totals USING (process_id)
LEFT JOIN (SELECT * FROM process_metadata WHERE field_name = 'description') USING (process_id)
