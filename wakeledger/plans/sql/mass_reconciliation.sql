-- uses: matched_emissions
SELECT fuel, pollutant,
       coalesce(sum(mass), 0) AS inventory_kg,
       coalesce(sum(mass) FILTER (n_flows = 0), 0) AS unmapped_kg,
       coalesce(sum(mass) FILTER (n_flows > 0 AND coalesce(tkm, 0) = 0), 0) AS no_work_kg,
       coalesce(sum(mass) FILTER (n_flows > 0 AND tkm <> 0), 0) AS carried_kg,
       coalesce(sum(mass * factor) FILTER (n_flows > 0 AND tkm <> 0), 0) AS published_kg
FROM matched_emissions
GROUP BY ALL
