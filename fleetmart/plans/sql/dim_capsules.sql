-- The capsule dimension: every staged capsule column.
SELECT id AS capsule_id, status, type, reuse_count, water_landings, land_landings FROM capsules
