-- Records and distinct satellites seen in the feed per launch.
SELECT launch AS satellite_launch_id, count(*) AS records, count(DISTINCT id) AS satellites
FROM satellites
GROUP BY 1
