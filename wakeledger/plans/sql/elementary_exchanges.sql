-- uses: elementary_terms
SELECT destination, origin, fuel, ship_type, subtype, flow_uuid, name, context, description, dqi,
       coalesce(sum(term), 0) AS amount
FROM elementary_terms
GROUP BY ALL
