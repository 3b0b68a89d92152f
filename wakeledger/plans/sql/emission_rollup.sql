-- uses: emission_rows
SELECT pollutant,
       (5 - bit_count(grouping(ship_type, fuel, zone, leg, engine)))::INT AS depth,
       ship_type, fuel, zone, leg, engine,
       count(DISTINCT run_id) AS n_runs,
       coalesce(sum(mass), 0) AS mass_kg,
       mass_kg * 0.00110231 AS short_tons
FROM emission_rows
GROUP BY pollutant, ROLLUP (ship_type, fuel, zone, leg, engine)
