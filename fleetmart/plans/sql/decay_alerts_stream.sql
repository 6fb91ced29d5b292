-- One alert per satellite reported decayed, from the decayed record that was received first.
WITH decayed AS (
    SELECT id, _sdc_received_at, _sdc_sequence, spaceTrack.NORAD_CAT_ID AS norad, spaceTrack.DECAY_DATE AS decay
    FROM satellites
    WHERE spaceTrack.DECAY_DATE IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_received_at, _sdc_sequence) = 1
)
SELECT id AS satellite_id, CAST(norad AS INTEGER) AS norad_id, CAST(decay AS DATE) AS decay_date, _sdc_sequence AS alert_sequence
FROM decayed
