-- uses: exchange_table
SELECT process_id, count(*) AS n_exchanges, count(*) FILTER (is_input) AS n_inputs,
       coalesce(sum(amount) FILTER (flow_type = 'ELEMENTARY_FLOW'), 0) AS elementary_g
FROM exchange_table
GROUP BY process_id
