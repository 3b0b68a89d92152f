-- uses: process_identities, process_totals
WITH arrivals AS (
    SELECT process_id,
           coalesce(epoch_us(submitted_at) >= epoch_us(TIMESTAMP '2024-12-01'), false) AS is_new
    FROM complete_runs
    JOIN process_identities USING (destination, origin, fuel, ship_type, subtype)
)
SELECT process_id,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action,
       n_exchanges, elementary_g
FROM arrivals JOIN process_totals USING (process_id)
GROUP BY ALL
