SELECT DISTINCT kind, entity_id, repo, exported_at,
       if(json_valid(doc_json), doc_json, NULL)::JSON AS doc
FROM entities
WHERE json_extract_string(doc, '$."@id"') = entity_id
