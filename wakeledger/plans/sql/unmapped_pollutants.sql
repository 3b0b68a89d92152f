-- uses: matched_emissions
SELECT pollutant, context, if(n_matches = 0, 'no_entry', 'no_flow_id') AS reason,
       count(DISTINCT run_id) AS n_runs, coalesce(sum(mass), 0) AS mass_kg
FROM matched_emissions
WHERE n_flows = 0
GROUP BY ALL
