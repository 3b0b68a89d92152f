-- uses: emission_inventory
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, fuel, pollutant,
       count(*) AS n_runs, sum(mass_kg) AS mass_kg
FROM complete_runs JOIN emission_inventory USING (run_id)
WHERE submitted_at IS NOT NULL
GROUP BY ALL
