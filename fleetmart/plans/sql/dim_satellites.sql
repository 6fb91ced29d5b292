-- The satellite dimension: one row per tracking record with typed fields.
SELECT
    id AS satellite_id, version AS satellite_version, launch AS satellite_launch_id,
    longitude AS satellite_longitude, latitude AS satellite_latitude,
    height_km AS satellite_height_km, velocity_kms AS satellite_velocity_kms,
    spaceTrack.OBJECT_NAME AS st_object_name,
    CAST(spaceTrack.NORAD_CAT_ID AS INTEGER) AS st_norad_cat_id,
    spaceTrack.OBJECT_ID AS st_object_id,
    spaceTrack.OBJECT_TYPE AS st_object_type,
    CAST(spaceTrack.LAUNCH_DATE AS DATE) AS st_launch_date,
    CAST(spaceTrack.DECAY_DATE AS DATE) AS st_decay_date,
    spaceTrack.SITE AS st_launch_site,
    CAST(spaceTrack.EPOCH AS TIMESTAMP) AS st_epoch,
    CAST(spaceTrack.PERIOD AS DOUBLE) AS st_period_min,
    CAST(spaceTrack.INCLINATION AS DOUBLE) AS st_inclination_deg,
    CAST(spaceTrack.APOAPSIS AS DOUBLE) AS st_apoapsis_km,
    CAST(spaceTrack.PERIAPSIS AS DOUBLE) AS st_periapsis_km,
    spaceTrack.RCS_SIZE AS st_rcs_size,
    spaceTrack.DECAY_DATE IS NULL AS is_in_orbit
FROM satellites
