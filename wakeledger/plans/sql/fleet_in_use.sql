SELECT ship_type, subtype, installed_kw, capacity_t,
       (SELECT count(*) FROM runs r
        WHERE r.ship_type = v.ship_type AND r.subtype = v.subtype) AS n_runs
FROM vessels v
WHERE ship_type IN (SELECT ship_type FROM runs) AND subtype IN (SELECT subtype FROM runs)
