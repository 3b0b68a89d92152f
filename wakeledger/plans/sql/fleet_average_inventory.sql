-- uses: sound_runs, emission_inventory
SELECT ship_type, fuel, pollutant, count(*) AS n_runs, sum(tkm) AS total_tkm,
       1000 * sum(mass_kg) / sum(tkm) AS mean_g,
       min(1000 * mass_kg / tkm) AS min_g,
       max(1000 * mass_kg / tkm) AS max_g
FROM sound_runs JOIN emission_inventory USING (run_id)
GROUP BY ALL
