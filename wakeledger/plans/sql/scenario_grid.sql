-- uses: complete_runs, vessel_co2_rates
WITH typical AS (
    SELECT ship_type, subtype, unnest((SELECT list(source_name) FROM fuel_map)) AS fuel
    FROM (
        SELECT ship_type, subtype
        FROM complete_runs JOIN vessels USING (ship_type, subtype)
        GROUP BY ship_type, subtype
        QUALIFY row_number() OVER (PARTITION BY ship_type ORDER BY count(*) DESC, subtype) = 1
    )
), grid AS (
    SELECT *, unnest((SELECT list(t) FROM typical t), recursive := true) FROM routes
), timed AS (
    SELECT *,
           distance_nm / nullif(max_speed_kn * speed_ratio, 0) AS total_h,
           origin_maneuver_nm / 5.5 + dest_maneuver_nm / 3 AS maneuver_h,
           total_h - origin_maneuver_nm / 5.5 - dest_maneuver_nm / 3 AS transit_h,
           distance_nm * 1.852 * capacity_t * coalesce(utilization, 1) AS tkm
    FROM grid
    JOIN vessels USING (ship_type, subtype)
    LEFT JOIN origins USING (origin)
    LEFT JOIN ship_types USING (ship_type)
    LEFT JOIN vessel_co2_rates USING (ship_type, subtype, fuel)
)
SELECT destination, origin, fuel, ship_type, subtype,
       asked IS NOT NULL AS listed,
       coalesce((transit_h * eca_share + transit_h * (1 - eca_share)) * transit_rate, 0)
           + coalesce(0.065 * total_h * anchorage_rate, 0)
           + coalesce(maneuver_h * maneuvering_rate, 0)
           + coalesce((dwell_hours + dest_dwell_hours) * port_rate, 0) AS co2_kg,
       1000 * co2_kg / nullif(tkm, 0) AS g_per_tkm,
       coalesce(
           tkm > 0 AND co2_kg > 0 AND n_powers = 12 AND total_h >= 0
           AND transit_h * eca_share >= 0 AND transit_h * (1 - eca_share) >= 0
           AND if(in_eca,
                  maneuver_h >= 0 AND dwell_hours + dest_dwell_hours >= 0,
                  origin_maneuver_nm >= 0 AND dest_maneuver_nm >= 0
                      AND dwell_hours >= 0 AND dest_dwell_hours >= 0),
           false) AS sound
FROM timed
JOIN (SELECT ship_type, subtype, count(kw) AS n_powers FROM engine_power GROUP BY ALL)
    USING (ship_type, subtype)
LEFT JOIN (SELECT DISTINCT destination, origin, fuel, ship_type, subtype, 1 AS asked FROM runs)
    USING (destination, origin, fuel, ship_type, subtype)
