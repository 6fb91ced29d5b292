-- The fleet at each lift-off: every launch against every record extracted by then.
WITH moments AS (
    SELECT id AS launch_id, date_utc FROM launches WHERE date_utc IS NOT NULL
),
known AS (
    SELECT m.launch_id, s.id, arg_max({'deleted': s._sdc_deleted_at, 'decay': CAST(s.spaceTrack.DECAY_DATE AS DATE), 'height': s.height_km}, s._sdc_sequence) AS r
    FROM moments AS m
    JOIN satellites AS s ON s._sdc_extracted_at <= m.date_utc
    GROUP BY m.launch_id, s.id
),
counted AS (
    SELECT
        k.launch_id,
        count(*) AS tracked,
        count(*) FILTER (r.decay IS NULL OR r.decay > CAST(m.date_utc AS DATE)) AS in_orbit,
        avg(r.height) FILTER (r.decay IS NULL OR r.decay > CAST(m.date_utc AS DATE)) AS height
    FROM known AS k
    JOIN moments AS m USING (launch_id)
    WHERE r.deleted IS NULL OR r.deleted > m.date_utc
    GROUP BY k.launch_id
)
SELECT
    m.launch_id,
    m.date_utc AS launch_date_utc,
    coalesce(c.tracked, 0) AS satellites_tracked,
    coalesce(c.in_orbit, 0) AS satellites_in_orbit,
    c.height AS mean_height_km
FROM moments AS m
LEFT JOIN counted AS c USING (launch_id)
