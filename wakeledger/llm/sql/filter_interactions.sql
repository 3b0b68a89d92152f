WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^ \t-\r]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
    FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, good, toxic,
           if(len(words) < 50, 'A', '')
           || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labelled USING (doc_id)
), orders AS (
    WITH RECURSIVE begun (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter
        FROM begun, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
        WHERE NOT contains(filter_order, letter)
    )
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM begun WHERE length(filter_order) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS alive
    FROM judged, orders
)
SELECT part, filter_order, step,
       count(*) FILTER (alive AND NOT fails) AS kept,
       count(*) FILTER (alive AND fails) AS removed,
       count(*) FILTER (NOT alive AND fails) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (alive AND fails AND good) AS good_lost,
       count(*) FILTER (alive AND fails AND toxic) AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
