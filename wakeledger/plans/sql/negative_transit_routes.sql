-- uses: voyage_hours, energy_inventory
SELECT destination, origin, count(*) AS n_runs,
       count(*) FILTER (transit_h < 0) AS n_negative,
       min(transit_h) AS least_transit_h,
       first(run_id ORDER BY transit_h NULLS LAST, run_id) AS worst_run_id,
       sum(kwh) FILTER (transit_h < 0) AS negative_kwh
FROM complete_runs
JOIN voyage_hours USING (run_id)
JOIN (SELECT run_id, sum(kwh) AS kwh FROM energy_inventory WHERE leg = 'Transit' GROUP BY run_id)
    USING (run_id)
GROUP BY destination, origin
HAVING n_negative > 0
