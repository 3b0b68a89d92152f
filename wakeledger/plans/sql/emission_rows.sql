-- uses: voyages, energy_inventory, factor_table
SELECT run_id, destination, origin, fuel, ship_type, subtype, tkm, zone, leg, engine, hours, kw,
       pollutant, parent, em_flag, zone_tag, ef, elf,
       zone || '/' || leg AS context,
       ef * kwh / 1000 AS mass,
       if(engine = 'Main' AND leg IN ('Anchorage', 'Maneuvering'), elf, 1) AS low_load,
       CASE WHEN contains(parent, ' ECA') THEN 'ECA'
            WHEN contains(parent, 'nonECA') THEN 'nonECA' END AS parent_zone
FROM energy_inventory
JOIN voyages USING (run_id)
JOIN factor_table USING (engine, fuel)
WHERE zone_tag IN ('', zone)
