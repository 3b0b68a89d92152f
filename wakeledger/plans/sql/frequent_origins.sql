SELECT ship_type, origin,
       (sum(count(*)) OVER (PARTITION BY ship_type))::BIGINT AS n_type_runs,
       count(*) AS approx_runs
FROM runs
WHERE ship_type IS NOT NULL AND origin IS NOT NULL
GROUP BY ship_type, origin
QUALIFY approx_runs * 100 >= n_type_runs
