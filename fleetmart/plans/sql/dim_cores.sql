-- The core dimension at core-by-launch grain, repeats kept.
SELECT
    c.id AS core_id, c.serial, c.status, c.rtls_attempts, c.rtls_landings, c.asds_attempts,
    c.asds_landings, c.last_update
FROM cores AS c,
    unnest(CASE WHEN len(c.launches) > 0 THEN c.launches ELSE [NULL::VARCHAR] END) AS u(launch_id)
