-- uses: resolve_references
WITH cited AS (
    SELECT json_extract(doc, '$.indicators[*]') AS items,
           (doc ->> 'hasUncertainties')::BOOLEAN AS has_uncertainties
    FROM resolve_references JOIN current_entities USING (kind, entity_id)
    WHERE kind = 'dq_systems' AND field_name = 'flow_dq_system'
), indicators AS (
    SELECT (i ->> 'position')::INT AS indicator, i ->> 'name' AS indicator_name,
           json_extract(i, '$.scores[*]') || [NULL] AS items
    FROM (SELECT generate_subscripts(items, 1) AS seq, unnest(items) AS i FROM cited)
    QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY seq) = 1
)
SELECT indicator, indicator_name, (s ->> 'position')::INT AS score, s ->> 'label' AS score_label,
       (s ->> 'uncertainty')::DOUBLE AS uncertainty,
       (SELECT has_uncertainties FROM cited) AS has_uncertainties
FROM (SELECT *, generate_subscripts(items, 1) AS seq, unnest(items) AS s FROM indicators)
QUALIFY row_number() OVER (PARTITION BY indicator, score ORDER BY seq) = 1
