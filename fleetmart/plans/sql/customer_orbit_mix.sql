-- Per customer, orbit and regime: distinct payloads.
SELECT u.customer, p.orbit, p.regime, count(DISTINCT p.id) AS payloads
FROM payloads AS p, unnest(p.customers) AS u(customer)
WHERE u.customer IS NOT NULL
GROUP BY 1, 2, 3
