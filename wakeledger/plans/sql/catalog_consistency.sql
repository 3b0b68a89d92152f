-- uses: exchange_table, fuel_links
WITH expected AS (
    SELECT ship_type,
           unnest((SELECT list(DISTINCT flow_uuid) FROM fuel_links WHERE flow_uuid IS NOT NULL))
               AS flow_uuid
    FROM (SELECT DISTINCT ship_type FROM exchange_table)
), counted AS (
    SELECT ship_type, flow_uuid, count(DISTINCT process_id) AS n_processes
    FROM expected LEFT JOIN exchange_table USING (ship_type, flow_uuid)
    GROUP BY ALL
)
SELECT *, n_processes > 0 AS in_catalog,
       bool_and(n_processes > 0) OVER (PARTITION BY ship_type) AS replaced
FROM counted
