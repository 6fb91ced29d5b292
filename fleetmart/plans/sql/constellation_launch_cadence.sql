-- Per month: constellation launches and the days since each one's predecessor.
WITH forecast AS (
WITH lp AS (
    SELECT l.id AS launch_id, l.name AS launch_name, CAST(l.date_utc AS DATE) AS launch_date,
           l.success, u.payload_id
    FROM launches AS l, unnest(l.payloads) AS u(payload_id)
),
pn AS (
    SELECT p.id AS payloads_id, CAST(u.norad AS INTEGER) AS norad_id
    FROM payloads AS p, unnest(p.norad_ids) AS u(norad)
    WHERE p.name ILIKE 'Starlink%'
),
s AS (
    SELECT id AS satellite_id, CAST(spaceTrack.NORAD_CAT_ID AS INTEGER) AS norad_id,
           spaceTrack.DECAY_DATE IS NULL AS is_in_orbit
    FROM satellites
),
facts AS (
    SELECT DISTINCT lp.launch_id, lp.launch_name, lp.launch_date, s.satellite_id, s.is_in_orbit
    FROM lp JOIN pn ON lp.payload_id = pn.payloads_id JOIN s ON s.norad_id = pn.norad_id
    WHERE lp.success
),
per_launch AS (
    SELECT launch_id, min(launch_name) AS launch_name, min(launch_date) AS launch_date,
           count(*) AS deployed, count(*) FILTER (WHERE is_in_orbit) AS in_orbit
    FROM facts GROUP BY launch_id
),
history AS (
    SELECT *,
        row_number() OVER w AS launch_number,
        sum(deployed) OVER w AS cum_deployed,
        sum(in_orbit) OVER w AS cum_in_orbit
    FROM per_launch
    WINDOW w AS (ORDER BY launch_date ASC NULLS LAST, launch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
params AS (
    SELECT max(launch_date) AS last_date, max(launch_number) AS n_launches,
           CAST(max(cum_deployed) AS DOUBLE) AS total_deployed,
           CAST(max(cum_in_orbit) AS DOUBLE) AS total_in_orbit,
           avg(deployed) AS mean_deployed, avg(in_orbit) AS mean_in_orbit,
           CAST(max(launch_date) - min(launch_date) AS DOUBLE) / NULLIF(count(*) - 1, 0) AS gap
    FROM history
),
steps AS (
    SELECT g.n,
        last_date + CAST(round_even(g.n * gap, 0) AS INTEGER) AS launch_date,
        n_launches + g.n AS launch_number,
        CAST(round_even(mean_deployed, 0) AS BIGINT) AS deployed,
        CAST(round_even(mean_in_orbit, 0) AS BIGINT) AS in_orbit,
        CAST(round_even(total_deployed + g.n * mean_deployed, 0) AS BIGINT) AS cum_deployed,
        CAST(round_even(total_in_orbit + g.n * mean_in_orbit, 0) AS BIGINT) AS cum_in_orbit
    FROM params, range(1, 1501) AS g(n)
),
kept AS (
    SELECT * FROM steps WHERE n <= (SELECT min(n) FROM steps WHERE cum_in_orbit >= 42000)
)
SELECT launch_id, launch_name, launch_date,
       CAST(strftime(launch_date, '%Y%m%d') AS INTEGER) AS launch_date_id,
       CAST(launch_number AS BIGINT) AS launch_number,
       CAST(deployed AS BIGINT) AS satellites_deployed, CAST(in_orbit AS BIGINT) AS satellites_in_orbit,
       CAST(cum_deployed AS BIGINT) AS cumulative_deployed, CAST(cum_in_orbit AS BIGINT) AS cumulative_in_orbit,
       false AS is_projected
FROM history
UNION ALL
SELECT NULL, 'Projected Launch #' || CAST(launch_number AS VARCHAR), launch_date,
       CAST(strftime(launch_date, '%Y%m%d') AS INTEGER), CAST(launch_number AS BIGINT),
       deployed, in_orbit, cum_deployed, cum_in_orbit, true
FROM kept
),
history AS (SELECT launch_number, launch_date FROM forecast WHERE NOT is_projected),
gaps AS (
    SELECT h.launch_date, h.launch_date - p.launch_date AS gap_days
    FROM history AS h LEFT JOIN history AS p ON p.launch_number = h.launch_number - 1
    WHERE h.launch_date IS NOT NULL
)
SELECT CAST(date_trunc('month', launch_date) AS DATE) AS month, count(*) AS launches,
    avg(gap_days) AS mean_gap_days, CAST(max(gap_days) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY 1
