-- Each landing pad's stated attempts and successes against landings recorded on launches.
WITH observed AS (
    SELECT c.e.landpad AS pad,
        count(*) FILTER (WHERE c.e.landing_success IS NOT NULL) AS observed_attempts,
        count(*) FILTER (WHERE c.e.landing_success = 'true') AS observed_successes
    FROM launches AS l, unnest(l.cores) AS c(e)
    WHERE c.e.landpad IS NOT NULL
    GROUP BY 1
)
SELECT p.id AS landpad_id, p.landing_attempts AS stated_attempts,
    coalesce(o.observed_attempts, 0) AS observed_attempts,
    p.landing_successes AS stated_successes,
    coalesce(o.observed_successes, 0) AS observed_successes,
    coalesce(p.landing_attempts = coalesce(o.observed_attempts, 0)
        AND p.landing_successes = coalesce(o.observed_successes, 0), false) AS matches
FROM landpads AS p LEFT JOIN observed AS o ON o.pad = p.id
