-- Each booster flight with the days since the same core's previous flight.
WITH flights AS (
    SELECT DISTINCT c.e.core AS core_id, l.id AS launch_id, CAST(l.date_utc AS DATE) AS launch_date
    FROM launches AS l, unnest(l.cores) AS c(e)
    WHERE c.e.core IS NOT NULL AND l.date_utc IS NOT NULL
)
SELECT core_id, launch_id, launch_date,
    row_number() OVER w AS flight_seq,
    lag(launch_id) OVER w AS previous_launch_id,
    CAST(launch_date - lag(launch_date) OVER w AS INTEGER) AS days_since_previous
FROM flights
WINDOW w AS (PARTITION BY core_id ORDER BY launch_date, launch_id)
