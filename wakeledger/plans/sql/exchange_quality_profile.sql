-- uses: library_exchanges, flow_quality_scale
WITH entries AS (
    SELECT repo, process_id, regexp_extract_all(dq_entry, '[0-9]') AS digits
    FROM library_exchanges JOIN current_entities ON kind = 'processes' AND entity_id = process_id
    WHERE regexp_full_match(dq_entry, '\([0-9](;[0-9])*\)')
), scored AS (
    SELECT repo, process_id, generate_subscripts(digits, 1)::INT AS indicator,
           unnest(digits)::INT AS score
    FROM entries
)
SELECT repo, indicator, score, named.indicator_name, score_label,
       count(*) AS n_exchanges, count(DISTINCT process_id) AS n_processes
FROM scored
LEFT JOIN (SELECT DISTINCT indicator, indicator_name FROM flow_quality_scale) named
    USING (indicator)
LEFT JOIN flow_quality_scale USING (indicator, score)
GROUP BY ALL
