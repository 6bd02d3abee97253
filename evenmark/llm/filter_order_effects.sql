WITH failures AS (
    SELECT coalesce(source, '') AS part, quality = 1 AS good, toxic = 1 AS toxic,
           list_filter([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * list_unique(words) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS failed
    FROM (
        SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ) LEFT JOIN labels USING (doc_id)
), orders AS (
    WITH RECURSIVE begun (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter
        FROM begun JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter) ON NOT contains(filter_order, letter)
    )
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM begun WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM (
        SELECT *, list_contains(failed, filter_order[step]) AS fails,
               list_has_any(failed, string_split(left(filter_order, step - 1), '')) AS gone
        FROM failures, orders
    )
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
