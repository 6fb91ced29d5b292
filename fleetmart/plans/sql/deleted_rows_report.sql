-- Soft-deleted records per source table and month of deletion.
WITH d AS (
    SELECT 'payloads' AS table_name, id, _sdc_deleted_at AS deleted_at FROM payloads
    UNION ALL SELECT 'satellites', id, _sdc_deleted_at FROM satellites
    UNION ALL SELECT 'cores', id, _sdc_deleted_at FROM cores
    UNION ALL SELECT 'landpads', id, _sdc_deleted_at FROM landpads
    UNION ALL SELECT 'dragons', id, _sdc_deleted_at FROM dragons
)
SELECT table_name, CAST(date_trunc('month', deleted_at) AS DATE) AS month,
    count(*) AS deleted_rows, count(DISTINCT id) AS deleted_ids
FROM d WHERE deleted_at IS NOT NULL
GROUP BY 1, 2
