-- Launch counts and success rate per calendar year.
SELECT
    CAST(year(date_utc) AS INTEGER) AS launch_year,
    count(*) AS launches,
    count(*) FILTER (WHERE success) AS successes,
    count(*) FILTER (WHERE NOT success) AS failures,
    count(*) FILTER (WHERE success IS NULL) AS unknown,
    count(*) FILTER (WHERE upcoming) AS upcoming,
    CAST(round(100.0 * CAST(count(*) FILTER (WHERE success) AS DECIMAL(18, 0))
               / NULLIF(count(*) FILTER (WHERE success IS NOT NULL), 0), 1) AS DOUBLE) AS success_pct
FROM launches
GROUP BY 1
