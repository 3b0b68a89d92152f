-- uses: complete_runs
WITH named AS (
    SELECT destination, origin, fuel, ship_type, subtype, count(*) AS n_runs,
           'Transport, ' || lower(ship_type) || '; ' || lower(fuel) || ' powered; '
               || origin || ' to ' || destination AS process_name,
           regexp_replace(process_name, ';[^;]*$', '') AS flow_name
    FROM complete_runs
    GROUP BY destination, origin, fuel, ship_type, subtype
), keyed AS (
    SELECT *,
           [trim(process_name, ' '),
            trim(flow_name, ' ') || '/Technosphere Flows / 48-49: Transportation and Warehousing'
                || ' / 4831: Deep Sea, Coastal, and Great Lakes Water Transportation'] AS paths
    FROM named
), hashed AS (
    SELECT *,
           [md5(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(lower(p))) FOR p IN paths] AS hs
    FROM keyed
), identified AS (
    SELECT *,
           [concat_ws('-', h[1:8], h[9:12], '3' || h[14:16],
                      translate(h[17], '0123456789abcdef', '89ab89ab89ab89ab') || h[18:20],
                      h[21:32]) FOR h IN hs] AS ids
    FROM hashed
)
SELECT destination, origin, fuel, ship_type, subtype, n_runs,
       process_name, ids[1] AS process_id, flow_name, ids[2] AS flow_uuid
FROM identified
