-- uses: exchange_table
SELECT ship_type, flow_uuid, count(*) AS n_rows,
       count(DISTINCT process_id) AS n_processes,
       count(DISTINCT nullif(origin, '')) AS n_origins,
       count(*) FILTER (amount = 0) AS n_zero,
       sum(amount) AS total_amount
FROM exchange_table
GROUP BY ALL
