-- Per customer: distinct payloads, their total mass, and launches used.
WITH pairs AS (
    SELECT DISTINCT u.customer, p.id, p.mass_kg, p.launch
    FROM payloads AS p, unnest(p.customers) AS u(customer)
    WHERE u.customer IS NOT NULL
),
per_payload AS (SELECT customer, id, max(mass_kg) AS mass_kg FROM pairs GROUP BY 1, 2)
SELECT t.customer, t.payloads, t.total_mass_kg, coalesce(l.launches, 0) AS launches
FROM (SELECT customer, count(*) AS payloads, sum(mass_kg) AS total_mass_kg FROM per_payload GROUP BY 1) AS t
LEFT JOIN (SELECT customer, count(DISTINCT launch) AS launches FROM pairs GROUP BY 1) AS l
    ON l.customer = t.customer
