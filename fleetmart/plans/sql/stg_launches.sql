-- Launch by payload by core by capsule rows; an empty or NULL list counts as one NULL element.
SELECT
    l.id AS launch_id,
    l.rocket AS rocket_id,
    l.name AS launch_name,
    l.date_utc AS launch_date_utc,
    l.success AS launch_success,
    l.net AS launch_net,
    l."window" AS launch_window,
    l.upcoming AS launch_upcoming,
    l.failures AS launch_failures,
    p.payload_id,
    c.core.core AS core_id,
    CAST(c.core.flight AS INTEGER) AS core_flight,
    CAST(c.core.landing_success AS BOOLEAN) AS landing_success,
    c.core.landpad AS landpad_id,
    k.capsule_id
FROM launches AS l,
    unnest(CASE WHEN len(l.payloads) > 0 THEN l.payloads ELSE [NULL::VARCHAR] END) AS p(payload_id),
    unnest(CASE WHEN len(l.cores) > 0 THEN l.cores
           ELSE [NULL::STRUCT(core VARCHAR, flight VARCHAR, landing_success VARCHAR, landpad VARCHAR)] END) AS c(core),
    unnest(CASE WHEN len(l.capsules) > 0 THEN l.capsules ELSE [NULL::VARCHAR] END) AS k(capsule_id)
