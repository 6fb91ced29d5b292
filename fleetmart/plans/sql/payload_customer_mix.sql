-- Per launch year: fleet-operator payloads versus other customers, and mean customers per payload.
WITH years AS (SELECT id, min(year(date_utc)) AS launch_year FROM launches GROUP BY id)
SELECT CAST(y.launch_year AS INTEGER) AS launch_year,
    count(*) AS payloads,
    count(*) FILTER (WHERE coalesce(list_contains(p.customers, 'Fleet Operator'), false)) AS own,
    count(*) FILTER (WHERE coalesce(len(list_filter(p.customers, lambda c: c IS NOT NULL AND c <> 'Fleet Operator')) > 0, false)) AS external,
    avg(coalesce(len(list_distinct(list_filter(p.customers, lambda c: c IS NOT NULL))), 0)) AS mean_customers
FROM payloads AS p LEFT JOIN years AS y ON y.id = p.launch
GROUP BY 1
