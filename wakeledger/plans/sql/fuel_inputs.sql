-- uses: fuel_terms
SELECT destination, origin, fuel, ship_type, subtype, flow_uuid, name, context, unit, provider_id,
       coalesce(sum(term), 0) AS amount
FROM fuel_terms
GROUP BY ALL
