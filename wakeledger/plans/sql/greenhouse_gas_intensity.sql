-- uses: sound_scenarios, emission_inventory
SELECT destination, origin, fuel, ship_type, subtype,
       1000 * sum(mass_kg) FILTER (pollutant = 'CO2') / tkm AS co2_g,
       1000 * sum(mass_kg) FILTER (pollutant = 'CH4') / tkm AS ch4_g,
       1000 * sum(mass_kg) FILTER (pollutant = 'N2O') / tkm AS n2o_g,
       co2_g + 28 * ch4_g + 265 * n2o_g AS co2e_g,
       n_engines = 3 AS fully_covered
FROM sound_scenarios
JOIN emission_inventory USING (run_id)
JOIN (
    SELECT fuel, count(co2 + ch4 + n2o) AS n_engines
    FROM emission_factors
    WHERE engine IN ('Main', 'Auxiliary', 'Boiler')
    GROUP BY fuel
) USING (fuel)
GROUP BY destination, origin, fuel, ship_type, subtype, tkm, n_engines
