-- uses: process_identities
SELECT process_id, min(process_name) AS name FROM process_identities GROUP BY process_id
