-- Per version: decayed current satellites and their lifetime in days.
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
SELECT satellite_version, count(*) AS decayed,
    avg(st_decay_date - st_launch_date) AS mean_lifetime_days,
    CAST(min(st_decay_date - st_launch_date) AS INTEGER) AS min_lifetime_days,
    CAST(max(st_decay_date - st_launch_date) AS INTEGER) AS max_lifetime_days
FROM cur WHERE st_launch_date IS NOT NULL AND st_decay_date IS NOT NULL
GROUP BY 1
