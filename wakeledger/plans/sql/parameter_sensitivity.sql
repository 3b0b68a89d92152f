-- uses: voyages, sound_runs, engine_power
WITH by_parameter AS (
    SELECT v.*, co2_kg,
           unnest(['open_sea_margin', 'coastal_margin', 'anchorage_share',
                   'dest_maneuver_speed', 'origin_maneuver_speed']) AS parameter
    FROM voyages v JOIN sound_runs USING (run_id)
), assumed AS (
    SELECT *, 1 + change_pct / 100 AS times,
           1.15 * if(parameter = 'open_sea_margin', times, 1) AS open_sea_margin,
           1.1 * if(parameter = 'coastal_margin', times, 1) AS coastal_margin,
           0.065 * if(parameter = 'anchorage_share', times, 1) AS anchorage_share,
           3 * if(parameter = 'dest_maneuver_speed', times, 1) AS dest_speed,
           5.5 * if(parameter = 'origin_maneuver_speed', times, 1) AS origin_speed,
           origin_maneuver_nm / origin_speed + dest_maneuver_nm / dest_speed AS maneuver_h
    FROM (SELECT *, unnest([-10, 10]) AS change_pct FROM by_parameter)
), varied AS (
    SELECT run_id, ship_type, fuel, parameter, change_pct, co2_kg,
           sum(co2 / 1000
               * CASE leg WHEN 'Transit' THEN total_h - maneuver_h
                          WHEN 'Anchorage' THEN total_h * anchorage_share
                          WHEN 'Maneuvering' THEN maneuver_h
                          ELSE dwell_hours + dest_dwell_hours END
               * CASE WHEN engine = 'Main' AND leg = 'Transit'
                          THEN installed_kw * load_factor * open_sea_margin
                      WHEN engine = 'Main' AND leg = 'Maneuvering'
                          THEN installed_kw * coastal_margin
                               * pow((dest_speed + origin_speed) / 2 / max_speed_kn, 3)
                      ELSE kw END) AS changed_kg
    FROM assumed
    JOIN engine_power USING (ship_type, subtype)
    JOIN emission_factors USING (engine, fuel)
    GROUP BY ALL
)
SELECT ship_type, fuel, parameter, change_pct,
       sum(co2_kg) AS base_kg, sum(changed_kg) AS varied_kg, varied_kg / base_kg AS ratio
FROM varied
GROUP BY ship_type, fuel, parameter, change_pct
