-- The date dimension: the calendar without its date description.
WITH days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '2000-01-01', CAST(current_date + INTERVAL 3 YEAR AS DATE), INTERVAL 1 DAY) AS g(d)
)
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_time_id,
    d AS _date,
    CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_description,
    CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(quarter(d) AS VARCHAR) || '. Quarter' AS quarter_description,
    CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS half_year,
    CASE WHEN month(d) <= 6 THEN '1. Halfyear' ELSE '2. Halfyear' END AS half_year_descr,
    CAST(year(d) AS INTEGER) AS year,
    CAST(weekofyear(d) AS INTEGER) AS calendar_week_name,
    CAST(dayofweek(d) AS INTEGER) AS day_n,
    CAST(isodow(d) AS INTEGER) AS weekday,
    dayname(d) AS weekday_description,
    CASE WHEN dayofweek(d) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_weekday,
    CASE WHEN dayofweek(d) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_working_day
FROM days
