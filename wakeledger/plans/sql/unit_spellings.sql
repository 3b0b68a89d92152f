SELECT unit, unit_id, property_id, factor
FROM (SELECT *, unnest([name] || coalesce(synonyms, [])) AS unit FROM units)
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY unit != name, unit_id) = 1
