-- Rows, NULL ids, repeated ids and repeated whole rows of each raw source.
WITH ids AS (
    SELECT 'launches' AS table_name, id FROM launches
    UNION ALL SELECT 'payloads', id FROM payloads
    UNION ALL SELECT 'satellites', id FROM satellites
    UNION ALL SELECT 'rockets', id FROM rockets
    UNION ALL SELECT 'cores', id FROM cores
    UNION ALL SELECT 'crew', id FROM crew
    UNION ALL SELECT 'capsules', id FROM capsules
    UNION ALL SELECT 'landpads', id FROM landpads
    UNION ALL SELECT 'dragons', id FROM dragons
),
distinct_rows AS (
    SELECT 'launches' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM launches)
    UNION ALL SELECT 'payloads', count(*) FROM (SELECT DISTINCT * FROM payloads)
    UNION ALL SELECT 'satellites', count(*) FROM (SELECT DISTINCT * FROM satellites)
    UNION ALL SELECT 'rockets', count(*) FROM (SELECT DISTINCT * FROM rockets)
    UNION ALL SELECT 'cores', count(*) FROM (SELECT DISTINCT * FROM cores)
    UNION ALL SELECT 'crew', count(*) FROM (SELECT DISTINCT * FROM crew)
    UNION ALL SELECT 'capsules', count(*) FROM (SELECT DISTINCT * FROM capsules)
    UNION ALL SELECT 'landpads', count(*) FROM (SELECT DISTINCT * FROM landpads)
    UNION ALL SELECT 'dragons', count(*) FROM (SELECT DISTINCT * FROM dragons)
),
per_id AS (SELECT table_name, id, count(*) AS n FROM ids GROUP BY 1, 2)
SELECT p.table_name, sum(p.n)::BIGINT AS rows,
    coalesce(sum(p.n) FILTER (WHERE p.id IS NULL), 0)::BIGINT AS null_ids,
    count(*) FILTER (WHERE p.id IS NOT NULL AND p.n > 1) AS repeated_ids,
    (sum(p.n) - min(d.n))::BIGINT AS repeated_rows
FROM per_id AS p JOIN distinct_rows AS d ON d.table_name = p.table_name
GROUP BY 1
