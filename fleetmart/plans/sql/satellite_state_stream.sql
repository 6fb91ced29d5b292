-- Current satellite state after the whole feed has streamed: the latest live record per id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) AS rn
    FROM satellites
)
SELECT
    id AS satellite_id, version AS satellite_version, launch AS satellite_launch_id,
    longitude AS satellite_longitude, latitude AS satellite_latitude,
    height_km AS satellite_height_km, velocity_kms AS satellite_velocity_kms,
    CAST(spaceTrack.NORAD_CAT_ID AS INTEGER) AS st_norad_cat_id,
    CAST(spaceTrack.LAUNCH_DATE AS DATE) AS st_launch_date,
    CAST(spaceTrack.DECAY_DATE AS DATE) AS st_decay_date,
    CAST(spaceTrack.EPOCH AS TIMESTAMP) AS st_epoch,
    spaceTrack.DECAY_DATE IS NULL AS is_in_orbit,
    _sdc_sequence AS last_sequence,
    _sdc_extracted_at AS last_extracted_at
FROM ranked
WHERE rn = 1 AND _sdc_deleted_at IS NULL
