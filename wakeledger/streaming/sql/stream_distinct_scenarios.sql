-- uses: complete_runs
SELECT destination, origin, fuel, ship_type, subtype, count(*) AS n_runs,
       first(run_id ORDER BY submitted_at NULLS LAST, run_id) AS first_run_id,
       make_timestamp(epoch_us(min(submitted_at))) AS first_at,
       make_timestamp(epoch_us(max(submitted_at))) AS last_at
FROM complete_runs
GROUP BY ALL
