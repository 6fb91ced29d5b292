-- Daily current satellites launched so far and in orbit, from the first launch to today.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn
    FROM satellites
),
cur AS (
    SELECT
        id AS satellite_id, version AS satellite_version, launch AS satellite_launch_id,
        height_km AS satellite_height_km,
        CAST(spaceTrack.LAUNCH_DATE AS DATE) AS st_launch_date,
        CAST(spaceTrack.DECAY_DATE AS DATE) AS st_decay_date,
        CAST(spaceTrack.INCLINATION AS DOUBLE) AS st_inclination_deg,
        spaceTrack.DECAY_DATE IS NULL AS is_in_orbit
    FROM ranked
    WHERE rn = 1 AND _sdc_deleted_at IS NULL
)
, days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series((SELECT min(st_launch_date) FROM cur), current_date, INTERVAL 1 DAY) AS g(d)
)
SELECT days.day,
    (SELECT count(*) FROM cur WHERE st_launch_date <= days.day) AS satellites_launched,
    (SELECT count(*) FROM cur WHERE st_launch_date <= days.day
        AND (st_decay_date IS NULL OR st_decay_date > days.day)) AS satellites_in_orbit
FROM days
