-- The rocket dimension: staged rockets, columns reordered.
SELECT
    rocket_id, rocket_name, active, first_flight, stages, description, cost_per_launch,
    success_rate_pct, engines_number, engines_type, engines_version, engines_layout,
    isp_sea_level, isp_vacuum, engine_loss_max, payload_leo_kg, payload_leo_lb,
    payload_gto_kg, payload_gto_lb
FROM (
    SELECT
        r.id AS rocket_id, r.name AS rocket_name, r.active, r.cost_per_launch, r.success_rate_pct,
        r.first_flight, r.stages, r.description,
        CAST(r.engines.number AS INTEGER) AS engines_number,
        r.engines.type AS engines_type, r.engines.version AS engines_version,
        r.engines.layout AS engines_layout,
        CAST(r.engines.isp.sea_level AS INTEGER) AS isp_sea_level,
        CAST(r.engines.isp.vacuum AS INTEGER) AS isp_vacuum,
        CAST(r.engines.engine_loss_max AS INTEGER) AS engine_loss_max,
        max(CASE WHEN w.pw.id = 'leo' THEN CAST(w.pw.kg AS INTEGER) END) AS payload_leo_kg,
        max(CASE WHEN w.pw.id = 'leo' THEN CAST(w.pw.lb AS INTEGER) END) AS payload_leo_lb,
        max(CASE WHEN w.pw.id = 'gto' THEN CAST(w.pw.kg AS INTEGER) END) AS payload_gto_kg,
        max(CASE WHEN w.pw.id = 'gto' THEN CAST(w.pw.lb AS INTEGER) END) AS payload_gto_lb
    FROM rockets AS r, unnest(r.payload_weights) AS w(pw)
    GROUP BY ALL
)
