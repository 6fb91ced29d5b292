-- Per table and extraction month: records received more than a day late, and the worst delay.
WITH d AS (
    SELECT 'payloads' AS table_name, _sdc_extracted_at AS ex, _sdc_received_at AS rc FROM payloads
    UNION ALL SELECT 'satellites', _sdc_extracted_at, _sdc_received_at FROM satellites
    UNION ALL SELECT 'cores', _sdc_extracted_at, _sdc_received_at FROM cores
    UNION ALL SELECT 'landpads', _sdc_extracted_at, _sdc_received_at FROM landpads
    UNION ALL SELECT 'dragons', _sdc_extracted_at, _sdc_received_at FROM dragons
)
SELECT table_name, CAST(date_trunc('month', ex) AS DATE) AS month, count(*) AS rows,
    count(*) FILTER (WHERE epoch_us(rc) - epoch_us(ex) > 86400000000) AS late_rows,
    max(epoch_us(rc) - epoch_us(ex)) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2
