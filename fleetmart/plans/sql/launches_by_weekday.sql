-- Launches and successes per weekday (Monday 1 .. Sunday 7) of the calendar.
WITH cal AS (
    SELECT CAST(d AS DATE) AS cal_date, isodow(CAST(d AS DATE)) AS weekday,
           dayname(CAST(d AS DATE)) AS weekday_description
    FROM generate_series(DATE '2000-01-01', CAST(current_date + INTERVAL 3 YEAR AS DATE), INTERVAL 1 DAY) AS g(d)
)
SELECT CAST(cal.weekday AS INTEGER) AS weekday, cal.weekday_description,
       count(*) AS launches, count(*) FILTER (WHERE l.success) AS successes
FROM launches AS l LEFT JOIN cal ON cal.cal_date = CAST(l.date_utc AS DATE)
GROUP BY 1, 2
