-- uses: exchange_table, flow_quality_scale
WITH scores AS (
    SELECT dqi, generate_subscripts(digits, 1)::INT AS indicator, unnest(digits)::INT AS score
    FROM (SELECT DISTINCT dqi, regexp_extract_all(dqi, '[0-9]') AS digits FROM exchange_table)
), spreads AS (
    SELECT dqi, exp(sqrt(sum(pow(ln(greatest(uncertainty, 1)), 2)))) AS spread
    FROM scores LEFT JOIN flow_quality_scale USING (indicator, score)
    GROUP BY dqi
    HAVING count(*) FILTER (has_uncertainties AND uncertainty >= 1) = count(*)
), flows AS (
    SELECT process_id, flow_uuid, unit, sum(amount) AS total,
           count(spread) = count(*) AND total > 0 AS ranged,
           if(ranged, sum(amount * pow(spread, -sign(amount))), NULL) AS low,
           if(ranged, sum(amount * pow(spread, sign(amount))), NULL) AS high
    FROM exchange_table LEFT JOIN spreads USING (dqi)
    WHERE NOT is_reference
    GROUP BY process_id, flow_uuid, unit
)
SELECT process_id, flow_uuid, unit, total AS amount,
       if(low > 0, sqrt(sqrt(high / low)), NULL) AS geometric_sd, low, high
FROM flows
