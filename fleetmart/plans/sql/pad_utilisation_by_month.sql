-- Landing attempts and successes per landing pad and launch month, with the pad's type.
WITH per_pad AS (
    SELECT c.e.landpad AS landpad_id, CAST(date_trunc('month', l.date_utc) AS DATE) AS month,
        count(*) FILTER (WHERE c.e.landing_success IS NOT NULL) AS attempts,
        count(*) FILTER (WHERE c.e.landing_success = 'true') AS successes
    FROM launches AS l, unnest(l.cores) AS c(e)
    WHERE c.e.landpad IS NOT NULL
    GROUP BY 1, 2
)
SELECT p.landpad_id, p.month, (SELECT min(type) FROM landpads WHERE id = p.landpad_id) AS pad_type,
    p.attempts, p.successes
FROM per_pad AS p
