-- Payload by customer by NORAD id by nationality by manufacturer, with dragon fields.
SELECT
    p.id AS payloads_id, p.name AS payloads_name, p.type AS payloads_type,
    p.reused AS payloads_reused, p.launch AS payloads_launch_id,
    p.mass_kg AS payloads_mass_kg, p.mass_lbs AS payloads_mass_lbs, p.orbit AS payloads_orbit,
    p.reference_system AS payloads_reference_system, p.regime AS payloads_regime,
    p.longitude AS payloads_longitude, p.semi_major_axis_km AS payloads_semi_major_axis_km,
    p.eccentricity AS payloads_eccentricity, p.periapsis_km AS payloads_periapsis_km,
    p.apoapsis_km AS payloads_apoapsis_km, p.inclination_deg AS payloads_inclination_deg,
    p.period_min AS payloads_period_min, p.lifespan_years AS payloads_lifespan_years,
    p.epoch AS payloads_epoch, p.mean_motion AS payloads_mean_motion, p.raan AS payloads_raan,
    p.arg_of_pericenter AS payloads_arg_of_pericenter, p.mean_anomaly AS payloads_mean_anomaly,
    p._sdc_extracted_at AS payloads_sdc_extracted_at, p._sdc_received_at AS payloads_sdc_received_at,
    p._sdc_batched_at AS payloads_sdc_batched_at, p._sdc_deleted_at AS payloads_sdc_deleted_at,
    p._sdc_sequence AS payloads_sdc_sequence, p._sdc_table_version AS payloads_sdc_table_version,
    p._sdc_sync_started_at AS payloads_sdc_sync_started_at,
    c.customer,
    CAST(n.norad AS INTEGER) AS norad_id,
    k.nationality,
    m.manufacturer,
    p.dragon.capsule AS dragon_capsule_id,
    CAST(p.dragon.mass_returned_kg AS DOUBLE) AS dragon_mass_returned_kg,
    CAST(p.dragon.mass_returned_lbs AS DOUBLE) AS dragon_mass_returned_lbs,
    CAST(p.dragon.flight_time_sec AS INTEGER) AS dragon_flight_time_sec,
    p.dragon.manifest AS dragon_manifest,
    CAST(p.dragon.water_landing AS BOOLEAN) AS dragon_water_landing,
    CAST(p.dragon.land_landing AS BOOLEAN) AS dragon_land_landing
FROM payloads AS p,
    unnest(CASE WHEN len(p.customers) > 0 THEN p.customers ELSE [NULL::VARCHAR] END) AS c(customer),
    unnest(CASE WHEN len(p.norad_ids) > 0 THEN p.norad_ids ELSE [NULL::VARCHAR] END) AS n(norad),
    unnest(CASE WHEN len(p.nationalities) > 0 THEN p.nationalities ELSE [NULL::VARCHAR] END) AS k(nationality),
    unnest(CASE WHEN len(p.manufacturers) > 0 THEN p.manufacturers ELSE [NULL::VARCHAR] END) AS m(manufacturer)
