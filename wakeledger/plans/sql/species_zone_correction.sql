-- uses: emission_rows
SELECT run_id, pollutant,
       coalesce(sum(mass), 0) AS mass_kg,
       coalesce(sum(mass) FILTER (coalesce(parent_zone, zone) = zone), 0) AS corrected_kg,
       mass_kg / nullif(corrected_kg, 0) AS overstatement
FROM emission_rows
GROUP BY run_id, pollutant
HAVING count(parent_zone) > 0
