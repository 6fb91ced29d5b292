-- Per launch year: booster flights on new and reflown cores, and landings.
SELECT CAST(year(l.date_utc) AS INTEGER) AS launch_year,
    count(*) AS core_flights,
    count(*) FILTER (WHERE CAST(c.e.flight AS INTEGER) = 1) AS first_flights,
    count(*) FILTER (WHERE CAST(c.e.flight AS INTEGER) > 1) AS reflights,
    count(*) FILTER (WHERE c.e.landing_success IS NOT NULL) AS landing_attempts,
    count(*) FILTER (WHERE CAST(c.e.landing_success AS BOOLEAN)) AS landings,
    CAST(round(100.0 * CAST(count(*) FILTER (WHERE CAST(c.e.landing_success AS BOOLEAN)) AS DECIMAL(18, 0))
        / NULLIF(count(*) FILTER (WHERE c.e.landing_success IS NOT NULL), 0), 1) AS DOUBLE) AS landing_pct
FROM launches AS l, unnest(l.cores) AS c(e)
WHERE c.e.core IS NOT NULL
GROUP BY 1
