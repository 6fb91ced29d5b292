-- The payload bridge: payload by customer by NORAD id by nationality by manufacturer.
SELECT
    p.id AS payloads_id, p.name AS payloads_name, p.type AS payloads_type,
    p.reused AS payloads_reused, p.launch AS payloads_launch_id,
    p.mass_kg AS payloads_mass_kg, p.mass_lbs AS payloads_mass_lbs, p.orbit AS payloads_orbit,
    p.reference_system AS payloads_reference_system, p.regime AS payloads_regime,
    p.inclination_deg AS payloads_inclination_deg, p.period_min AS payloads_period_min,
    p.lifespan_years AS payloads_lifespan_years,
    c.customer, CAST(n.norad AS INTEGER) AS norad_id, k.nationality, m.manufacturer
FROM payloads AS p,
    unnest(CASE WHEN len(p.customers) > 0 THEN p.customers ELSE [NULL::VARCHAR] END) AS c(customer),
    unnest(CASE WHEN len(p.norad_ids) > 0 THEN p.norad_ids ELSE [NULL::VARCHAR] END) AS n(norad),
    unnest(CASE WHEN len(p.nationalities) > 0 THEN p.nationalities ELSE [NULL::VARCHAR] END) AS k(nationality),
    unnest(CASE WHEN len(p.manufacturers) > 0 THEN p.manufacturers ELSE [NULL::VARCHAR] END) AS m(manufacturer)
