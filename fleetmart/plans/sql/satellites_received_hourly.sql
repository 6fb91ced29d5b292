-- Tracking records, distinct satellites and decayed records per hour of extraction.
SELECT CAST(date_trunc('hour', _sdc_extracted_at) AS TIMESTAMP) AS window_start,
    count(*) AS records, count(DISTINCT id) AS satellites,
    count(*) FILTER (WHERE spaceTrack.DECAY_DATE IS NOT NULL) AS decayed_records
FROM satellites
WHERE _sdc_extracted_at IS NOT NULL
GROUP BY 1
