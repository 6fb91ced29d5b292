-- Per crew member: launches by the crew list and by launch manifests, and whether they agree.
WITH listed AS (
    SELECT DISTINCT c.id AS crew_id, u.launch_id
    FROM crew AS c, unnest(c.launches) AS u(launch_id)
    WHERE u.launch_id IS NOT NULL
),
manifest AS (
    SELECT DISTINCT json_extract_string(u.m, '$.crew') AS crew_id, l.id AS launch_id
    FROM launches AS l,
        unnest(CASE WHEN json_valid(l.crew) AND json_type(l.crew) = 'ARRAY'
                    THEN CAST(json_extract(l.crew, '$[*]') AS JSON[]) ELSE [] END) AS u(m)
    WHERE json_extract_string(u.m, '$.crew') IS NOT NULL AND l.id IS NOT NULL
),
pairs AS (
    SELECT coalesce(a.crew_id, b.crew_id) AS crew_id, coalesce(a.launch_id, b.launch_id) AS launch_id,
        a.crew_id IS NOT NULL AS in_list, b.crew_id IS NOT NULL AS in_manifest
    FROM listed AS a FULL JOIN manifest AS b ON a.crew_id = b.crew_id AND a.launch_id = b.launch_id
),
dates AS (SELECT id, min(date_utc) AS date_utc FROM launches GROUP BY id),
per_crew AS (
    SELECT p.crew_id, count(*) FILTER (WHERE in_list) AS listed_launches,
        count(*) FILTER (WHERE in_manifest) AS manifest_launches,
        count(*) FILTER (WHERE NOT (in_list AND in_manifest)) AS differ,
        min(CAST(d.date_utc AS DATE)) AS first_launch_date
    FROM pairs AS p LEFT JOIN dates AS d ON d.id = p.launch_id
    GROUP BY 1
)
SELECT c.id AS crew_id, c.name, coalesce(p.listed_launches, 0) AS listed_launches,
    coalesce(p.manifest_launches, 0) AS manifest_launches, coalesce(p.differ, 0) = 0 AS agree,
    p.first_launch_date
FROM crew AS c LEFT JOIN per_crew AS p ON p.crew_id = c.id
