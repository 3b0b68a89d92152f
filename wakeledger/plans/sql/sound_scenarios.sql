-- uses: sound_runs
SELECT *
FROM sound_runs
QUALIFY row_number() OVER (
    PARTITION BY destination, origin, fuel, ship_type, subtype ORDER BY run_id
) = 1
