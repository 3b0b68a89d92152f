WITH cells (table_name, key_1, key_2, column_name, bad_value, n_runs) AS (
    SELECT 'routes', destination, origin,
           unnest(['distance_nm', 'eca_share', 'dest_maneuver_nm', 'origin_maneuver_nm']),
           unnest([distance_nm, eca_share, dest_maneuver_nm, origin_maneuver_nm]),
           (SELECT count(*) FROM runs r WHERE r.destination = t.destination AND r.origin = t.origin)
    FROM routes t
    UNION ALL
    SELECT 'origins', origin, '', 'dwell_hours', dwell_hours,
           (SELECT count(*) FROM runs r WHERE r.origin = t.origin)
    FROM origins t
    UNION ALL
    SELECT 'vessels', ship_type, subtype,
           unnest(['installed_kw', 'max_speed_kn', 'capacity_t']),
           unnest([installed_kw, max_speed_kn, capacity_t]),
           (SELECT count(*) FROM runs r WHERE r.ship_type = t.ship_type AND r.subtype = t.subtype)
    FROM vessels t
    UNION ALL
    SELECT 'ship_types', ship_type, '',
           unnest(['speed_ratio', 'utilization', 'dest_dwell_hours']),
           unnest([speed_ratio, utilization, dest_dwell_hours]),
           (SELECT count(*) FROM runs r WHERE r.ship_type = t.ship_type)
    FROM ship_types t
)
SELECT *
FROM cells
WHERE bad_value < 0
   OR bad_value > 1 AND column_name IN ('eca_share', 'speed_ratio', 'utilization')
   OR bad_value = 0 AND column_name IN (
       'distance_nm', 'installed_kw', 'max_speed_kn', 'capacity_t', 'speed_ratio', 'utilization')
