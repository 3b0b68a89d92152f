-- uses: process_identities
SELECT ship_type, fuel,
       row_number() OVER (PARTITION BY ship_type, fuel ORDER BY process_id)::INT AS draw,
       process_id,
       count(*) OVER (PARTITION BY ship_type, fuel) AS n_processes,
       n_processes / least(n_processes, 5) AS weight
FROM (
    SELECT DISTINCT lower(ship_type) AS ship_type, lower(fuel) AS fuel, process_id
    FROM process_identities
)
QUALIFY draw <= 5
