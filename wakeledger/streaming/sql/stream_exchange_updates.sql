-- uses: exchange_table
SELECT destination, origin, fuel, ship_type, subtype, process_id, count(*) AS n_exchanges,
       max(amount) FILTER (is_input) AS fuel_amount,
       coalesce(sum(amount) FILTER (flow_type = 'ELEMENTARY_FLOW'), 0) AS elementary_g
FROM exchange_table
GROUP BY ALL
