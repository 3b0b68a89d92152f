-- uses: exchange_table, process_identities
WITH stated AS (
    SELECT e.process_id, process_name, destination, origin, fuel, ship_type, subtype,
           if(is_reference, NULL, capacity_t) AS capacity_t,
           if(is_reference, NULL, utilization) AS utilization,
           is_reference
    FROM exchange_table e
    JOIN process_identities USING (destination, origin, fuel, ship_type, subtype)
    LEFT JOIN (SELECT * FROM vessels LEFT JOIN ship_types USING (ship_type))
        USING (ship_type, subtype)
)
SELECT process_id,
       if(count(DISTINCT process_name) = 1, min(process_name), NULL) AS process_name,
       if(count(DISTINCT destination) = 1, min(destination), NULL) AS destination,
       if(count(DISTINCT origin) = 1, min(origin), NULL) AS origin,
       if(count(DISTINCT fuel) = 1, min(fuel), NULL) AS fuel,
       if(count(DISTINCT ship_type) = 1, min(ship_type), NULL) AS ship_type,
       if(count(DISTINCT subtype) = 1, min(subtype), NULL) AS subtype,
       if(count(DISTINCT capacity_t) = 1, min(capacity_t), NULL) AS capacity_t,
       if(count(DISTINCT utilization) = 1, min(utilization), NULL) AS utilization,
       count(*) FILTER (is_reference) AS n_scenarios
FROM stated
GROUP BY process_id
