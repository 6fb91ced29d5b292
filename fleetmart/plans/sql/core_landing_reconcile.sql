-- Each core's stated landing attempts and landings against those recorded on launches.
WITH stated AS (
    SELECT id AS core_id,
        CAST(max(coalesce(rtls_attempts, 0) + coalesce(asds_attempts, 0)) AS INTEGER) AS stated_attempts,
        CAST(max(coalesce(rtls_landings, 0) + coalesce(asds_landings, 0)) AS INTEGER) AS stated_landings
    FROM cores GROUP BY id
),
observed AS (
    SELECT c.e.core AS core_id,
        count(DISTINCT l.id) FILTER (WHERE c.e.landing_success IS NOT NULL) AS observed_attempts,
        count(DISTINCT l.id) FILTER (WHERE c.e.landing_success = 'true') AS observed_landings
    FROM launches AS l, unnest(l.cores) AS c(e)
    WHERE c.e.core IS NOT NULL
    GROUP BY 1
)
SELECT s.core_id, s.stated_attempts, coalesce(o.observed_attempts, 0) AS observed_attempts,
    s.stated_landings, coalesce(o.observed_landings, 0) AS observed_landings,
    s.stated_attempts = coalesce(o.observed_attempts, 0)
        AND s.stated_landings = coalesce(o.observed_landings, 0) AS matches
FROM stated AS s LEFT JOIN observed AS o ON o.core_id = s.core_id
