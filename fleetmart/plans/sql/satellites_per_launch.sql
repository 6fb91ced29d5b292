-- Per launch: current satellites, those in orbit, decayed, and mean altitude.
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
SELECT satellite_launch_id, count(*) AS satellites,
    count(*) FILTER (WHERE is_in_orbit) AS in_orbit,
    count(*) FILTER (WHERE NOT is_in_orbit) AS decayed,
    avg(satellite_height_km) AS mean_height_km
FROM cur GROUP BY 1
