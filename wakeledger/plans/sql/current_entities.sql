-- uses: readable_entities
SELECT *, doc ->> 'name' AS name, doc ->> 'category' AS category,
       count(DISTINCT exported_at) OVER (PARTITION BY kind, entity_id) AS n_versions
FROM readable_entities
QUALIFY row_number() OVER (PARTITION BY kind, entity_id ORDER BY exported_at DESC, repo) = 1
