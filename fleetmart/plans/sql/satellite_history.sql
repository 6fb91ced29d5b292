-- Per satellite: periods of unchanged status, numbered as runs of equal records.
WITH records AS (
    SELECT DISTINCT
        id AS satellite_id,
        _sdc_sequence AS first_sequence,
        version AS satellite_version,
        launch AS satellite_launch_id,
        CAST(spaceTrack.NORAD_CAT_ID AS INTEGER) AS st_norad_cat_id,
        CAST(spaceTrack.LAUNCH_DATE AS DATE) AS st_launch_date,
        CAST(spaceTrack.DECAY_DATE AS DATE) AS st_decay_date,
        _sdc_deleted_at IS NOT NULL AS is_deleted,
        _sdc_extracted_at AS valid_from
    FROM satellites
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY satellite_id ORDER BY first_sequence)
        - row_number() OVER (
            PARTITION BY satellite_id, satellite_version, satellite_launch_id, st_norad_cat_id, st_launch_date, st_decay_date, is_deleted
            ORDER BY first_sequence
        ) AS run
    FROM records
),
periods AS (
    SELECT
        satellite_id,
        min(first_sequence) AS first_sequence,
        satellite_version,
        satellite_launch_id,
        st_norad_cat_id,
        st_launch_date,
        st_decay_date,
        is_deleted,
        arg_min(valid_from, first_sequence) AS valid_from
    FROM numbered
    GROUP BY satellite_id, satellite_version, satellite_launch_id, st_norad_cat_id, st_launch_date, st_decay_date, is_deleted, run
)
SELECT *, lead(valid_from) OVER (PARTITION BY satellite_id ORDER BY first_sequence) AS valid_to
FROM periods
