WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS bad, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), profiles AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, coalesce(list_min([strpos(filter_order, fails[i]) FOR i IN range(1, length(fails) + 1)]), 6) AS gone_at
    FROM profiles, orders
), steps AS (
    SELECT part, filter_order, step::INTEGER AS step,
        sum(if(gone_at > step, n, 0))::BIGINT AS kept,
        sum(if(gone_at = step, n, 0))::BIGINT AS removed,
        sum(if(gone_at < step AND contains(fails, filter_order[step]), n, 0))::BIGINT AS redundant,
        sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(gone_at = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(gone_at = step AND bad, n, 0))::BIGINT AS toxic_lost
    FROM fates, range(1, 6) places(step) GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS "filter"
FROM steps
