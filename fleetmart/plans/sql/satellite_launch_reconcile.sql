-- Per launch: satellites naming it, satellites its payloads' NORAD ids lead to, and both.
WITH latest AS (
    SELECT id, launch, try_cast(spaceTrack.NORAD_CAT_ID AS INTEGER) AS norad, _sdc_deleted_at
    FROM satellites
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) = 1
),
live AS (SELECT id, launch, norad FROM latest WHERE _sdc_deleted_at IS NULL),
stated AS (SELECT DISTINCT launch AS launch_id, id FROM live WHERE launch IS NOT NULL),
carried AS (SELECT l.id AS launch_id, u.payload FROM launches AS l, unnest(l.payloads) AS u(payload)),
norads AS (SELECT p.id AS payload, CAST(u.norad AS INTEGER) AS norad FROM payloads AS p, unnest(p.norad_ids) AS u(norad)),
linked AS (
    SELECT DISTINCT c.launch_id, s.id
    FROM carried AS c
    JOIN norads AS n ON n.payload = c.payload
    JOIN live AS s ON s.norad = n.norad
)
SELECT
    coalesce(s.launch_id, l.launch_id) AS launch_id,
    count(s.id) AS stated,
    count(l.id) AS linked,
    count(CASE WHEN s.id = l.id THEN 1 END) AS agreed
FROM stated AS s
FULL JOIN linked AS l ON l.launch_id = s.launch_id AND l.id = s.id
GROUP BY 1
