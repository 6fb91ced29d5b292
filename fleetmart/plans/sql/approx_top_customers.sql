-- The ten customers named on the most payloads, ranked (exact counts).
WITH counts AS (
    SELECT u.customer, count(DISTINCT p.id) AS approx_payloads
    FROM payloads AS p, unnest(p.customers) AS u(customer)
    WHERE u.customer IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY approx_payloads DESC, customer) AS INTEGER) AS rank,
    customer, approx_payloads
FROM counts
ORDER BY approx_payloads DESC, customer
LIMIT 10
