-- uses: emission_inventory
SELECT run_id, r.fuel, burned.mass_kg AS fuel_kg, exhaust.mass_kg AS co2_kg,
       co2_kg / fuel_kg AS co2_per_fuel,
       co2 / nullif(bsfc, 0) AS expected_ratio,
       co2_per_fuel / nullif(expected_ratio, 0) AS balance
FROM complete_runs r
JOIN emission_inventory burned USING (run_id)
JOIN emission_inventory exhaust USING (run_id)
LEFT JOIN emission_factors f ON f.fuel = r.fuel AND engine = 'Main'
WHERE burned.pollutant = 'BSFC' AND exhaust.pollutant = 'CO2' AND burned.mass_kg > 0
