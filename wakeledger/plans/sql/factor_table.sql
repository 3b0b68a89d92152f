WITH measured AS (
    SELECT engine, fuel,
           replace(replace(upper(factor), '_NONECA', ' nonECA'), '_ECA', ' ECA') AS label, ef
    FROM emission_factors
    UNPIVOT INCLUDE NULLS (ef FOR factor IN (COLUMNS(* EXCLUDE (engine, fuel))))
), labelled AS (
    SELECT engine, fuel, label, NULL AS parent, 'primary' AS em_flag, ef FROM measured
    UNION ALL
    SELECT engine, fuel, pollutant, label, 'secondary', ef * fraction
    FROM measured
    JOIN pollutants ON label = basis OR (basis = 'PM2.5' AND label IN ('PM25 ECA', 'PM25 nonECA'))
)
SELECT engine, fuel, label, parent, em_flag,
       CASE WHEN contains(label, ' ECA') THEN 'ECA'
            WHEN contains(label, 'nonECA') THEN 'nonECA' ELSE '' END AS zone_tag,
       trim(regexp_replace(label, 'nonECA|ECA', '', 'g'), ' ') AS pollutant,
       ef,
       coalesce((SELECT max(p.elf) FROM pollutants p WHERE p.pollutant = label), 1) AS elf
FROM labelled
