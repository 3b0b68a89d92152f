SELECT *
FROM runs
WHERE destination IS NOT NULL AND origin IS NOT NULL AND fuel IS NOT NULL
  AND ship_type IS NOT NULL AND subtype IS NOT NULL
