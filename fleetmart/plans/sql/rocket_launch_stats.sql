-- Per rocket on launches: launches, successes, first and last launch date.
SELECT
    l.rocket AS rocket_id,
    (SELECT min(r.name) FROM rockets AS r WHERE r.id = l.rocket) AS rocket_name,
    count(*) AS launches,
    count(*) FILTER (WHERE l.success) AS successes,
    min(CAST(l.date_utc AS DATE)) AS first_launch_date,
    max(CAST(l.date_utc AS DATE)) AS last_launch_date
FROM launches AS l
GROUP BY l.rocket
