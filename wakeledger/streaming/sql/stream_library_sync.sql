-- uses: scan_entities
SELECT kind, entity_id, repo, exported_at, name, version FROM scan_entities
