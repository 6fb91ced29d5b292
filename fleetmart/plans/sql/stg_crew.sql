-- One row per crew member and distinct launch listed; an empty or NULL list gives one NULL launch.
WITH numbered AS (SELECT *, row_number() OVER () AS source_row FROM crew)
SELECT crew_id, name, status, agency, image, wikipedia, launch_id
FROM (
    SELECT DISTINCT
        c.source_row, c.id AS crew_id, c.name, c.status, c.agency, c.image, c.wikipedia, u.launch_id
    FROM numbered AS c,
        unnest(CASE WHEN len(c.launches) > 0 THEN c.launches ELSE [NULL::VARCHAR] END) AS u(launch_id)
)
