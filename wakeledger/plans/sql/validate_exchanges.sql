-- uses: checked_exchanges
WITH counted AS (
    SELECT *, count(*) FILTER (is_reference) OVER (PARTITION BY process_id) AS n_references
    FROM checked_exchanges
), judged AS (
    SELECT process_id, unnest([
        if('' IN (coalesce(flow_uuid, ''), coalesce(name, ''), coalesce(unit, '')),
           'missing_field', NULL),
        if(unit NOT IN ('', 'g', 'kg', 't', 'l', 'm3', 'MJ', 't*km'), 'unknown_unit', NULL),
        if(is_undefined OR NOT isfinite(amount), 'undefined_amount', NULL),
        if(is_reference AND n_references > 1, 'reference_count', NULL)
    ]) AS rule
    FROM counted
)
SELECT process_id, rule, count(*) AS n_rows FROM judged WHERE rule IS NOT NULL GROUP BY ALL
