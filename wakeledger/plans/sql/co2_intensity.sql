-- uses: voyages, energy_inventory
SELECT run_id, destination, origin, fuel, ship_type, subtype,
       coalesce(sum(kwh * co2 / 1000), 0) AS co2_kg,
       tkm,
       1000 * co2_kg / nullif(tkm, 0) AS g_per_tkm,
       coalesce(tkm > 0 AND co2_kg > 0, false)
           AND NOT bool_or(kw IS NULL OR hours IS NULL OR hours < 0) AS sound
FROM energy_inventory
JOIN voyages USING (run_id)
LEFT JOIN emission_factors USING (engine, fuel)
GROUP BY run_id, destination, origin, fuel, ship_type, subtype, tkm
