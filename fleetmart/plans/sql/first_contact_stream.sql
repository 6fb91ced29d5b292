-- The first record of each satellite within 90 days after the launch it names.
SELECT
    l.id AS launch_id,
    s.id AS satellite_id,
    l.date_utc AS launch_date_utc,
    min(s._sdc_received_at) AS first_received_at,
    (epoch_us(min(s._sdc_received_at)) - epoch_us(l.date_utc)) / 3.6e9 AS hours_to_contact
FROM launches AS l
JOIN satellites AS s ON s.launch = l.id
WHERE s._sdc_received_at >= l.date_utc AND s._sdc_received_at <= l.date_utc + INTERVAL 90 DAY
GROUP BY l.id, s.id, l.date_utc
