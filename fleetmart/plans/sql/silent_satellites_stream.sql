-- Satellites not reported for over 30 days, though neither decayed nor deleted by then.
WITH heard AS (
    SELECT
        id,
        _sdc_received_at AS heard_at,
        max(_sdc_sequence) AS last_sequence,
        bool_or(spaceTrack.DECAY_DATE IS NOT NULL OR _sdc_deleted_at IS NOT NULL) AS gone
    FROM satellites
    GROUP BY 1, 2
),
followed AS (
    SELECT
        *,
        coalesce(lead(heard_at) OVER (PARTITION BY id ORDER BY heard_at), (SELECT max(_sdc_received_at) FROM satellites)) AS silent_to,
        bool_or(gone) OVER (PARTITION BY id ORDER BY heard_at) AS expected
    FROM heard
)
SELECT id AS satellite_id, heard_at AS last_received_at, last_sequence
FROM followed
WHERE silent_to > heard_at + INTERVAL 30 DAY AND NOT expected
