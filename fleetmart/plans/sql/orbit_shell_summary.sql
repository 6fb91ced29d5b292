-- Current satellites in orbit per whole-degree inclination and 50 km altitude band.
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
SELECT CAST(round(CAST(st_inclination_deg AS DECIMAL(18, 6)), 0) AS INTEGER) AS inclination_band,
    CAST(50 * floor(satellite_height_km / 50) AS INTEGER) AS altitude_band_km,
    count(*) AS satellites, avg(satellite_height_km) AS mean_height_km
FROM cur
WHERE is_in_orbit AND st_inclination_deg IS NOT NULL AND satellite_height_km IS NOT NULL
GROUP BY 1, 2
