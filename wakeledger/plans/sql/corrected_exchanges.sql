-- uses: exchange_terms
SELECT destination, origin, fuel, ship_type, subtype, flow_uuid,
       coalesce(sum(term), 0) AS default_amount,
       coalesce(sum(term * low_load) FILTER (coalesce(parent_zone, zone) = zone), 0)
           / count(DISTINCT run_id) AS corrected_amount
FROM exchange_terms
GROUP BY ALL
