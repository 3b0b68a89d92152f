-- uses: engine_power
SELECT ship_type, subtype, fuel,
       sum(kw * co2 / 1000) FILTER (leg = 'Transit') AS transit_rate,
       sum(kw * co2 / 1000) FILTER (leg = 'Anchorage') AS anchorage_rate,
       sum(kw * co2 / 1000) FILTER (leg = 'Maneuvering') AS maneuvering_rate,
       sum(kw * co2 / 1000) FILTER (leg = 'Port') AS port_rate
FROM engine_power JOIN emission_factors USING (engine)
GROUP BY ALL
