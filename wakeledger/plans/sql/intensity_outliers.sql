-- uses: sound_runs
SELECT run_id, ship_type, subtype, fuel, g_per_tkm,
       median(g_per_tkm) OVER peers AS peer_median,
       count(*) OVER peers AS n_peers,
       g_per_tkm / peer_median AS ratio
FROM sound_runs
WINDOW peers AS (PARTITION BY ship_type, fuel)
QUALIFY ratio > 5 OR ratio < 0.2
