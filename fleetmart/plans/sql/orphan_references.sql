-- Every reference between raw sources that names a missing parent, with its occurrences.
WITH refs AS (
    SELECT 'launches.rocket' AS reference, rocket AS v, 'rockets' AS parent FROM launches
    UNION ALL SELECT 'launches.payloads', u.v, 'payloads' FROM launches AS l, unnest(l.payloads) AS u(v)
    UNION ALL SELECT 'launches.cores.core', u.e.core, 'cores' FROM launches AS l, unnest(l.cores) AS u(e)
    UNION ALL SELECT 'launches.cores.landpad', u.e.landpad, 'landpads' FROM launches AS l, unnest(l.cores) AS u(e)
    UNION ALL SELECT 'launches.capsules', u.v, 'capsules' FROM launches AS l, unnest(l.capsules) AS u(v)
    UNION ALL SELECT 'payloads.launch', launch, 'launches' FROM payloads
    UNION ALL SELECT 'satellites.launch', launch, 'launches' FROM satellites
    UNION ALL SELECT 'cores.launches', u.v, 'launches' FROM cores AS c, unnest(c.launches) AS u(v)
    UNION ALL SELECT 'crew.launches', u.v, 'launches' FROM crew AS c, unnest(c.launches) AS u(v)
),
parents AS (
    SELECT 'rockets' AS parent, id FROM rockets
    UNION ALL SELECT 'payloads', id FROM payloads
    UNION ALL SELECT 'cores', id FROM cores
    UNION ALL SELECT 'landpads', id FROM landpads
    UNION ALL SELECT 'capsules', id FROM capsules
    UNION ALL SELECT 'launches', id FROM launches
)
SELECT reference, v AS missing_id, count(*) AS occurrences
FROM refs
WHERE v IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents AS p WHERE p.parent = refs.parent AND p.id = refs.v)
GROUP BY 1, 2
