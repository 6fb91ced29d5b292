-- Pairs of satellites at most 50 km apart in one sync: every pair compared.
WITH latest AS (
    SELECT DISTINCT ON (_sdc_sync_started_at, id)
        _sdc_sync_started_at AS sync_started_at, id, radians(longitude) AS lon, radians(latitude) AS lat, 6371 + height_km AS r
    FROM satellites
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND height_km IS NOT NULL
    ORDER BY _sdc_sync_started_at, id, _sdc_sequence DESC
),
points AS (
    SELECT sync_started_at, id, r * cos(lat) * cos(lon) AS x, r * cos(lat) * sin(lon) AS y, r * sin(lat) AS z FROM latest
)
SELECT
    a.sync_started_at,
    a.id AS satellite_a,
    b.id AS satellite_b,
    sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance_km
FROM points AS a
JOIN points AS b ON a.sync_started_at = b.sync_started_at AND a.id < b.id
WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) <= 50
