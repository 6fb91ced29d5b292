-- The landing pad dimension with its success percentage.
SELECT
    id AS landpads_id, name AS landpads_name, full_name AS landpads_full_name,
    status AS landpads_status, type AS landpads_type, locality AS landpads_locality,
    region AS landpads_region, latitude AS landpads_latitude, longitude AS landpads_longitude,
    landing_attempts AS landpads_landing_attempts, landing_successes AS landpads_landing_successes,
    CAST(round(100.0 * CAST(landing_successes AS DECIMAL(18, 0)) / NULLIF(landing_attempts, 0), 1) AS DOUBLE)
        AS landpads_landing_success_pct
FROM landpads
