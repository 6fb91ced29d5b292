-- One row per core and element of its launch list; an empty or NULL list gives one NULL launch.
SELECT
    c.id AS core_id, c.serial, c.status, c.rtls_attempts, c.rtls_landings, c.asds_attempts,
    c.asds_landings, c.last_update, u.launch_id,
    c._sdc_extracted_at, c._sdc_received_at, c._sdc_batched_at, c._sdc_deleted_at,
    c._sdc_sequence, c._sdc_table_version, c._sdc_sync_started_at
FROM cores AS c,
    unnest(CASE WHEN len(c.launches) > 0 THEN c.launches ELSE [NULL::VARCHAR] END) AS u(launch_id)
