-- uses: voyages
SELECT run_id, total_h, origin_maneuver_h, dest_maneuver_h,
       total_h - origin_maneuver_h - dest_maneuver_h AS transit_h,
       0.065 * total_h AS anchorage_h,
       dwell_hours AS origin_port_h,
       dest_dwell_hours AS dest_port_h
FROM voyages
