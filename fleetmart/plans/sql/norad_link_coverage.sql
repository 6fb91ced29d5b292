-- Per launch year: NORAD ids listed on payloads, and how many are tracked.
WITH years AS (SELECT id, min(year(date_utc)) AS launch_year FROM launches GROUP BY id),
listed AS (
    SELECT DISTINCT CAST(y.launch_year AS INTEGER) AS launch_year, CAST(u.n AS INTEGER) AS norad_id
    FROM payloads AS p LEFT JOIN years AS y ON y.id = p.launch, unnest(p.norad_ids) AS u(n)
    WHERE u.n IS NOT NULL
),
tracked AS (
    SELECT DISTINCT CAST(spaceTrack.NORAD_CAT_ID AS INTEGER) AS norad_id FROM satellites
    WHERE spaceTrack.NORAD_CAT_ID IS NOT NULL
)
SELECT launch_year, count(*) AS listed, count(t.norad_id) AS tracked,
    count(*) - count(t.norad_id) AS untracked
FROM listed LEFT JOIN tracked AS t ON t.norad_id = listed.norad_id
GROUP BY 1
