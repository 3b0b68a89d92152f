-- uses: process_identities
SELECT process_id, count(*) AS n_runs,
       count(DISTINCT (destination, origin, fuel, ship_type, subtype)) AS n_scenarios,
       min(run_id) AS first_run_id,
       bool_or(i.n_runs > 1) AS repeated_scenario,
       count(DISTINCT subtype) > 1 AS several_subtypes,
       count(DISTINCT (destination, origin, fuel, ship_type)) > 1 AS several_spellings
FROM complete_runs JOIN process_identities i USING (destination, origin, fuel, ship_type, subtype)
GROUP BY process_id
HAVING count(*) > 1
