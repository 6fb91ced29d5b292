-- Per capsule: distinct launches flown against its stated reuse count.
WITH flown AS (
    SELECT u.cap, count(DISTINCT l.id) AS flights
    FROM launches AS l, unnest(l.capsules) AS u(cap)
    WHERE u.cap IS NOT NULL
    GROUP BY 1
)
SELECT c.id AS capsule_id, coalesce(f.flights, 0) AS flights, c.reuse_count AS stated_reuse,
    greatest(coalesce(f.flights, 0) - 1, 0) AS observed_reuse,
    coalesce(c.reuse_count = greatest(coalesce(f.flights, 0) - 1, 0), false) AS matches
FROM capsules AS c LEFT JOIN flown AS f ON f.cap = c.id
