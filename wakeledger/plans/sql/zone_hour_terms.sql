-- uses: voyages, voyage_hours
WITH by_zone AS (
    SELECT h.*, eca_share, if(in_eca, 1, 0) AS origin_in_eca, unnest(['ECA', 'nonECA']) AS zone
    FROM voyage_hours h JOIN voyages USING (run_id)
), shares AS (
    SELECT *,
           if(zone = 'ECA', eca_share, 1 - eca_share) AS sea_share,
           if(zone = 'ECA', origin_in_eca, 1 - origin_in_eca) AS origin_share,
           if(zone = 'ECA', 1, 0) AS dest_share,
           unnest(['Transit', 'Anchorage', 'Maneuvering', 'Port']) AS leg
    FROM by_zone
)
SELECT run_id, zone, leg,
       if(leg = 'Transit', transit_h * sea_share, 0) AS sea_h,
       origin_share * CASE leg WHEN 'Maneuvering' THEN origin_maneuver_h
                               WHEN 'Port' THEN origin_port_h ELSE 0 END AS origin_h,
       dest_share * CASE leg WHEN 'Maneuvering' THEN dest_maneuver_h
                             WHEN 'Anchorage' THEN anchorage_h
                             WHEN 'Port' THEN dest_port_h ELSE 0 END AS dest_h
FROM shares
