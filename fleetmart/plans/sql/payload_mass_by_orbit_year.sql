-- Payload count and total mass per orbit and launch year, each payload once.
WITH rows AS (
    SELECT DISTINCT p.orbit, CAST(year(l.date_utc) AS INTEGER) AS launch_year, p.id, p.mass_kg
    FROM payloads AS p LEFT JOIN launches AS l ON l.id = p.launch
)
SELECT orbit, launch_year, count(DISTINCT id) AS payloads, sum(mass_kg) AS total_mass_kg,
    count(DISTINCT id) FILTER (WHERE mass_kg IS NULL) AS missing_mass
FROM rows GROUP BY 1, 2
