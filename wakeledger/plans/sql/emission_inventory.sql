-- uses: emission_rows
SELECT run_id, pollutant,
       count(*) AS n_rows,
       coalesce(sum(mass), 0) AS mass_kg,
       coalesce(sum(mass) FILTER (zone = 'ECA'), 0) AS eca_kg,
       coalesce(sum(mass) FILTER (leg = 'Transit'), 0) AS transit_kg,
       coalesce(sum(mass) FILTER (engine = 'Main'), 0) AS main_kg,
       mass_kg * 0.00110231 AS short_tons
FROM emission_rows
GROUP BY run_id, pollutant
