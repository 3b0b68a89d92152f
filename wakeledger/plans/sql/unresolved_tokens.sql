-- uses: process_metadata
SELECT field_name, token, count(*) AS n_processes, min(process_id) AS first_process_id
FROM (
    SELECT *, unnest([
        '[SHIP DESCRIPTION]', '[SHIP_TYPE]', '[FUEL]', '[PORT]', '[DESTINATION]',
        '[Capacity (metric tons)]', '[Subtype]', '[Utilization]', '[ANCH_TIME]',
        '[ORIGIN_MANEUV_SPEED]', '[DEST_MANEUV_SPEED]', '[SM_COASTAL]', '[SM_OPEN]', '[YEAR]'
    ]) AS token
    FROM process_metadata
)
WHERE contains(rendered, token)
GROUP BY ALL
