-- uses: voyages
WITH tested AS (
    SELECT run_id, [
        if(distance_nm + eca_share + dest_maneuver_nm + origin_maneuver_nm IS NULL, 'route', NULL),
        if(dwell_hours IS NULL, 'origin_dwell', NULL),
        if(installed_kw + max_speed_kn IS NULL, 'vessel', NULL),
        if(EXISTS (SELECT 1 FROM vessels s WHERE s.ship_type = v.ship_type
                   AND s.subtype = v.subtype AND s.capacity_t IS NULL), 'capacity', NULL),
        if(speed_ratio IS NULL, 'speed_ratio', NULL),
        if(utilization IS NULL, 'utilization', NULL),
        if(dest_dwell_hours IS NULL, 'dest_dwell_hours', NULL),
        if((SELECT count(transit_kw + maneuvering_kw + port_kw + anchorage_kw)
            FROM service_loads s WHERE s.ship_type = v.ship_type AND s.subtype = v.subtype
            AND engine IN ('Auxiliary', 'Boiler')) < 2, 'service_load', NULL),
        if((SELECT count(nox + pm10_noneca + pm10_eca + pm25_noneca + pm25_eca + bsfc + co + co2
                         + n2o + so2_noneca + so2_eca + hc + voc + ch4)
            FROM emission_factors f WHERE f.fuel = v.fuel
            AND engine IN ('Main', 'Auxiliary', 'Boiler')) < 3, 'factors', NULL)
    ] AS problems
    FROM voyages v
)
SELECT * FROM (SELECT run_id, unnest(problems) AS problem FROM tested) WHERE problem IS NOT NULL
UNION ALL
SELECT run_id, 'incomplete' FROM runs ANTI JOIN voyages USING (run_id)
