-- The run-rate forecast made at every earlier launch against what happened.
WITH deployed AS (
    SELECT l.id, min(CAST(l.date_utc AS DATE)) AS day, count(DISTINCT (s.id, s.spaceTrack.DECAY_DATE IS NULL)) AS satellites
    FROM (SELECT id, date_utc, unnest(payloads) AS payload FROM launches WHERE success) AS l
    JOIN (SELECT id, CAST(unnest(norad_ids) AS INTEGER) AS norad FROM payloads WHERE lower(name) LIKE 'starlink%') AS p
        ON p.id = l.payload
    JOIN satellites AS s ON CAST(s.spaceTrack.NORAD_CAT_ID AS INTEGER) = p.norad
    GROUP BY l.id
),
history AS (
    SELECT
        row_number() OVER (ORDER BY day, id) AS n,
        day,
        CAST(sum(satellites) OVER (ORDER BY day, id) AS BIGINT) AS total
    FROM deployed
    WHERE day IS NOT NULL
),
forecasts AS (
    SELECT
        h.n,
        a.ahead,
        h.day,
        h.day + CAST(round_even(a.ahead * ((h.day - f.day) / CAST(h.n - 1 AS DOUBLE)), 0) AS INTEGER) AS predicted_date,
        CAST(round_even(h.total + a.ahead * (h.total / CAST(h.n AS DOUBLE)), 0) AS BIGINT) AS predicted_deployed
    FROM history AS h, (SELECT min(day) AS day FROM history) AS f, (VALUES (1), (10), (100)) AS a(ahead)
    WHERE h.n >= 2
)
SELECT
    f.n AS launch_number,
    f.ahead,
    f.day AS cutoff_date,
    f.predicted_date,
    h.day AS actual_date,
    CAST(f.predicted_date - h.day AS INTEGER) AS error_days,
    f.predicted_deployed,
    h.total AS actual_deployed
FROM forecasts AS f
JOIN history AS h ON h.n = f.n + f.ahead
