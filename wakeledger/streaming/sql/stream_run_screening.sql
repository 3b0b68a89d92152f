-- uses: sound_runs, missing_lookups
SELECT run_id, sound IS NOT NULL AS accepted, g_per_tkm,
       coalesce(string_agg(problem, ';' ORDER BY problem), '') AS problems
FROM runs LEFT JOIN sound_runs USING (run_id) LEFT JOIN missing_lookups USING (run_id)
GROUP BY ALL
