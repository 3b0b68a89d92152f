-- uses: voyages, sound_runs, engine_power
WITH slowed AS (
    SELECT *, unnest([60, 70, 80, 90, 100]) AS speed_pct
    FROM voyages SEMI JOIN sound_runs USING (run_id)
), by_engine AS (
    SELECT run_id, speed_pct, tkm, engine, co2,
           CASE leg
               WHEN 'Transit' THEN total_h * 100 / speed_pct - origin_maneuver_h - dest_maneuver_h
               WHEN 'Anchorage' THEN 0.065 * total_h * 100 / speed_pct
               WHEN 'Maneuvering' THEN origin_maneuver_h + dest_maneuver_h
               ELSE dwell_hours + dest_dwell_hours
           END AS hours,
           kw * if(engine = 'Main' AND leg = 'Transit', pow(speed_pct / 100, 3), 1) AS power
    FROM slowed
    JOIN engine_power USING (ship_type, subtype)
    LEFT JOIN emission_factors USING (engine, fuel)
)
SELECT run_id, speed_pct,
       sum(hours) FILTER (engine = 'Main') AS voyage_h,
       sum(hours * power) AS kwh,
       sum(hours * power * co2) / tkm AS g_per_tkm
FROM by_engine
GROUP BY run_id, speed_pct, tkm
