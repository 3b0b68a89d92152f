-- uses: complete_runs
SELECT *,
       distance_nm / nullif(max_speed_kn * speed_ratio, 0) AS total_h,
       origin_maneuver_nm / 5.5 AS origin_maneuver_h,
       dest_maneuver_nm / 3 AS dest_maneuver_h,
       distance_nm * 1.852 * capacity_t * coalesce(utilization, 1) AS tkm
FROM complete_runs
LEFT JOIN routes USING (destination, origin)
LEFT JOIN origins USING (origin)
LEFT JOIN vessels USING (ship_type, subtype)
LEFT JOIN ship_types USING (ship_type)
