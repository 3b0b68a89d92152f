-- uses: emission_rows, zone_hour_terms
SELECT role, place, pollutant, count(DISTINCT run_id) AS n_runs,
       coalesce(sum(spent_h * kw * ef / 1000) FILTER (hours IS NOT NULL), 0) AS mass_kg
FROM (
    SELECT run_id, pollutant, hours, kw, ef,
           unnest(['origin', 'sea', 'destination']) AS role,
           unnest([origin, 'GLO', destination]) AS place,
           unnest([origin_h, sea_h, dest_h]) AS spent_h
    FROM emission_rows JOIN zone_hour_terms USING (run_id, zone, leg)
    WHERE pollutant <> 'BSFC'
)
GROUP BY ALL
