-- Current satellites by version, launch year and site, with every subtotal.
WITH latest AS (
    SELECT *
    FROM satellites
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) = 1
),
fleet AS (
    SELECT
        version AS satellite_version,
        CAST(year(CAST(spaceTrack.LAUNCH_DATE AS DATE)) AS INTEGER) AS launch_year,
        spaceTrack.SITE AS launch_site,
        spaceTrack.DECAY_DATE IS NULL AS is_in_orbit,
        height_km
    FROM latest
    WHERE _sdc_deleted_at IS NULL
)
SELECT
    satellite_version,
    launch_year,
    launch_site,
    grouping(satellite_version) = 1 AS all_versions,
    grouping(launch_year) = 1 AS all_years,
    grouping(launch_site) = 1 AS all_sites,
    count(*) AS satellites,
    count(*) FILTER (is_in_orbit) AS in_orbit,
    avg(height_km) FILTER (is_in_orbit) AS mean_height_km
FROM fleet
GROUP BY CUBE (satellite_version, launch_year, launch_site)
HAVING count(*) > 0
