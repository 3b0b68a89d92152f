-- uses: emission_rows
SELECT e.*, coalesce(n_matches, 0) AS n_matches, coalesce(n_flows, 0) AS n_flows, factor
FROM emission_rows e
LEFT JOIN (
    SELECT source_name, source_context, count(*) AS n_matches, count(target_uuid) AS n_flows,
           sum(coalesce(conversion_factor, 1)) FILTER (target_uuid IS NOT NULL) AS factor
    FROM crosswalk
    WHERE source_unit = 'kg'
    GROUP BY ALL
) ON source_name = pollutant AND source_context = context
WHERE pollutant <> 'BSFC'
