-- Current satellites and those in orbit per rocket, through each satellite's launch.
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
SELECT r.id AS rocket_id, min(r.name) AS rocket_name,
    count(*) AS satellites, count(*) FILTER (WHERE cur.is_in_orbit) AS in_orbit
FROM cur
LEFT JOIN launches AS l ON l.id = cur.satellite_launch_id
LEFT JOIN rockets AS r ON r.id = l.rocket
GROUP BY 1
