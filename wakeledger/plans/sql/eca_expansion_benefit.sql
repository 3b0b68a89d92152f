-- uses: voyages, emission_rows
WITH moved AS (
    SELECT e.*,
           CASE WHEN leg IN ('Transit', 'Anchorage') THEN hours
                WHEN zone = 'nonECA' THEN 0
                WHEN leg = 'Port' THEN dwell_hours + dest_dwell_hours
                ELSE origin_maneuver_h + dest_maneuver_h
           END AS joined_hours
    FROM emission_rows e JOIN voyages USING (run_id)
    WHERE in_eca IS NOT TRUE AND pollutant IN ('SO2', 'PM10', 'PM25')
)
SELECT origin, pollutant, count(DISTINCT run_id) AS n_runs,
       coalesce(sum(mass), 0) AS base_kg,
       coalesce(sum(joined_hours * kw * ef / 1000), 0) AS joined_kg,
       joined_kg / nullif(base_kg, 0) AS ratio
FROM moved
GROUP BY origin, pollutant
