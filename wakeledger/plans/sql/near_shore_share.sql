-- uses: emission_rows, sound_runs
SELECT destination, origin, pollutant,
       coalesce(sum(mass) FILTER (leg = 'Transit'), 0) AS transit_kg,
       coalesce(sum(mass) FILTER (leg = 'Anchorage'), 0) AS anchorage_kg,
       coalesce(sum(mass) FILTER (leg = 'Maneuvering'), 0) AS maneuvering_kg,
       coalesce(sum(mass) FILTER (leg = 'Port'), 0) AS port_kg,
       (anchorage_kg + maneuvering_kg + port_kg) / nullif(sum(mass), 0) AS near_shore
FROM emission_rows SEMI JOIN sound_runs USING (run_id)
WHERE pollutant <> 'BSFC'
GROUP BY destination, origin, pollutant
