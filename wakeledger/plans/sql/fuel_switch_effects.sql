-- uses: sound_scenarios, emission_inventory
WITH masses AS (SELECT * FROM sound_scenarios JOIN emission_inventory USING (run_id))
SELECT ship_type, a.fuel AS from_fuel, b.fuel AS to_fuel, pollutant, count(*) AS n_pairs,
       sum(a.mass_kg) AS from_kg, sum(b.mass_kg) AS to_kg, to_kg / nullif(from_kg, 0) AS ratio
FROM masses a JOIN masses b USING (destination, origin, ship_type, subtype, pollutant)
WHERE a.fuel <> b.fuel
GROUP BY ship_type, a.fuel, b.fuel, pollutant
