-- uses: emission_rows
SELECT run_id, pollutant,
       coalesce(sum(mass), 0) AS mass_kg,
       coalesce(sum(mass * low_load), 0) AS adjusted_kg,
       coalesce(sum(mass * (low_load - 1)), 0) AS extra_kg
FROM emission_rows
GROUP BY run_id, pollutant
HAVING bool_or(elf <> 1)
