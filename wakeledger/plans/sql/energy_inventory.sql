-- uses: complete_runs, zone_hours, engine_power
SELECT run_id, zone, leg, engine, hours, kw, coalesce(hours * kw, 0) AS kwh
FROM (SELECT *, unnest(['Main', 'Auxiliary', 'Boiler']) AS engine FROM zone_hours)
JOIN complete_runs USING (run_id)
LEFT JOIN engine_power USING (ship_type, subtype, engine, leg)
