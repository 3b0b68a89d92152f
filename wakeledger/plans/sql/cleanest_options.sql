-- uses: sound_scenarios
SELECT destination, origin,
       row_number() OVER (
           PARTITION BY destination, origin ORDER BY g_per_tkm, ship_type, subtype, fuel
       )::INT AS place,
       ship_type, subtype, fuel, g_per_tkm,
       count(*) OVER route AS n_options,
       g_per_tkm / min(g_per_tkm) OVER route AS times_best
FROM sound_scenarios
WINDOW route AS (PARTITION BY destination, origin)
QUALIFY place <= 3
