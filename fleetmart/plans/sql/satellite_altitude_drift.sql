-- Per month and version: altitude change of satellites in orbit between extractions.
WITH heights AS (
    SELECT DISTINCT id, _sdc_sequence, _sdc_extracted_at, height_km
    FROM satellites
    WHERE height_km IS NOT NULL
),
changes AS (
    SELECT
        id,
        CAST(date_trunc('month', _sdc_extracted_at) AS DATE) AS month,
        height_km,
        lag(height_km) OVER (PARTITION BY id ORDER BY _sdc_sequence) AS before_km
    FROM heights
),
latest AS (
    SELECT id, version, spaceTrack.DECAY_DATE AS decay_date, _sdc_deleted_at
    FROM satellites
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) = 1
)
SELECT
    c.month,
    l.version AS satellite_version,
    count(*) AS re_extractions,
    avg(c.before_km) AS mean_height_before_km,
    avg(c.height_km) AS mean_height_km,
    avg(c.height_km - c.before_km) AS mean_change_km
FROM changes AS c
JOIN latest AS l ON l.id = c.id
WHERE c.before_km IS NOT NULL AND l._sdc_deleted_at IS NULL AND l.decay_date IS NULL
GROUP BY 1, 2
