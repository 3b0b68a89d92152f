WITH by_engine AS (
    SELECT *, unnest(['Main', 'Auxiliary', 'Boiler']) AS engine
    FROM vessels LEFT JOIN ship_types USING (ship_type)
), by_leg AS (
    SELECT *, unnest(['Transit', 'Anchorage', 'Maneuvering', 'Port']) AS leg FROM by_engine
), paced AS (
    SELECT *,
           CASE WHEN engine = 'Main' THEN
               CASE leg WHEN 'Transit' THEN max_speed_kn * speed_ratio
                        WHEN 'Maneuvering' THEN 4.25
                        WHEN 'Anchorage' THEN 0 END
           END AS speed_kn
    FROM by_leg
)
SELECT ship_type, subtype, engine, leg, speed_kn,
       pow(speed_kn / nullif(max_speed_kn, 0), 3) AS load_factor,
       CASE WHEN engine = 'Main' AND leg = 'Port' THEN 0
            WHEN engine = 'Main' THEN installed_kw * load_factor * if(leg = 'Transit', 1.15, 1.1)
            WHEN leg = 'Transit' THEN transit_kw
            WHEN leg = 'Anchorage' THEN anchorage_kw
            WHEN leg = 'Maneuvering' THEN maneuvering_kw
            ELSE port_kw
       END AS kw
FROM paced LEFT JOIN service_loads USING (ship_type, subtype, engine)
