"""Every job of the library by name, each a function of (spark, source_dir)."""

from __future__ import annotations

from fleetmart.plans import build, fleet_state, forecasting, links, models, reports, reuse, satellites, staging, star, tracking
from fleetmart.sources import tables
from fleetmart.streaming import contacts, feed

JOBS = {
    # Staged tables.
    "stg_capsules": staging.stg_capsules_job,
    "stg_cores": staging.stg_cores_job,
    "stg_crew": staging.stg_crew_job,
    "stg_dragons": staging.stg_dragons_job,
    "stg_landpads": staging.stg_landpads_job,
    "stg_launches": staging.stg_launches_job,
    "stg_payloads": staging.stg_payloads_job,
    "stg_rockets": staging.stg_rockets_job,
    "stg_satellites": staging.stg_satellites_job,
    "time": staging.calendar_job,
    # Dimensions and facts.
    "dim_capsules": star.dim_capsules_job,
    "dim_cores": star.dim_cores_job,
    "dim_landpads": star.dim_landpads_job,
    "dim_payloads": star.dim_payloads_job,
    "dim_rockets": star.dim_rockets_job,
    "dim_satellites": star.dim_satellites_job,
    "dim_time": star.dim_time_job,
    "fact_launches": star.fact_launches_job,
    "fact_forecast": star.fact_forecast_job,
    "target_answer": star.target_answer_job,
    "preview_forecast": star.preview_forecast_job,
    # Loading, building and checking.
    "source_load": tables.load_sources,
    "source_key_checks": tables.source_key_checks,
    "build_star_schema": build.build_star_schema,
    "run_data_tests": build.run_data_tests,
    "refresh_warehouse": build.refresh_warehouse,
    "refresh_changes": build.refresh_changes,
    # Satellites.
    "satellites_merge": satellites.satellites_merge,
    "satellites_per_launch": satellites.satellites_per_launch,
    "satellite_lifetime_by_version": satellites.satellite_lifetime_by_version,
    "decay_events_by_month": satellites.decay_events_by_month,
    "orbit_shell_summary": satellites.orbit_shell_summary,
    "satellites_by_rocket": satellites.satellites_by_rocket,
    "fleet_in_orbit_by_date": satellites.fleet_in_orbit_by_date,
    "survival_curve": satellites.survival_curve,
    "sample_satellites": satellites.sample_satellites,
    "approx_height_quantiles": satellites.approx_height_quantiles,
    "approx_distinct_norad_by_year": satellites.approx_distinct_norad_by_year,
    "fleet_state_at_launch": fleet_state.fleet_state_at_launch,
    "satellite_history": tracking.satellite_history,
    "satellite_manoeuvres": tracking.satellite_manoeuvres,
    "close_approaches": tracking.close_approaches,
    "tracked_ids_any_period": tracking.tracked_ids_any_period,
    "fleet_cube": satellites.fleet_cube,
    "satellite_altitude_drift": tracking.satellite_altitude_drift,
    "satellite_launch_reconcile": tracking.satellite_launch_reconcile,
    "payload_satellite_match": links.payload_satellite_match,
    # Launches, boosters, payloads and crew.
    "launches_by_year": reports.launches_by_year,
    "rocket_launch_stats": reports.rocket_launch_stats,
    "launches_by_weekday": reports.launches_by_weekday,
    "core_turnaround": reports.core_turnaround,
    "core_landing_reconcile": reports.core_landing_reconcile,
    "landpad_landing_reconcile": reports.landpad_landing_reconcile,
    "payload_mass_by_orbit_year": reports.payload_mass_by_orbit_year,
    "customer_payloads": reports.customer_payloads,
    "payload_customer_mix": reports.payload_customer_mix,
    "norad_link_coverage": reports.norad_link_coverage,
    "orphan_references": reports.orphan_references,
    "deleted_rows_report": reports.deleted_rows_report,
    "late_arrivals": reports.late_arrivals,
    "payload_name_audit": reports.payload_name_audit,
    "crew_flights": reports.crew_flights,
    "capsule_reuse": reports.capsule_reuse,
    "approx_top_customers": reports.approx_top_customers,
    "booster_reuse_by_year": reports.booster_reuse_by_year,
    "pad_utilisation_by_month": reports.pad_utilisation_by_month,
    "customer_orbit_mix": reports.customer_orbit_mix,
    "launch_failure_causes": reports.launch_failure_causes,
    "core_reuse_components": reuse.core_reuse_components,
    # Forecasts and models.
    "forecast_sensitivity": forecasting.forecast_sensitivity,
    "fleet_growth_monthly": forecasting.fleet_growth_monthly,
    "fleet_growth_trend": forecasting.fleet_growth_trend,
    "forecast_with_attrition": forecasting.forecast_with_attrition,
    "forecast_backtest": forecasting.forecast_backtest,
    "forecast_interval": forecasting.forecast_interval,
    "constellation_launch_cadence": forecasting.constellation_launch_cadence,
    "launch_success_model": models.launch_success_model,
    "orbit_shell_clusters": models.orbit_shell_clusters,
    # The tracking feed read as a stream (the folder's satellites file).
    "satellite_state_stream": feed.satellite_state_stream,
    "satellites_received_hourly": feed.satellites_received_hourly,
    "decay_alerts_stream": feed.decay_alerts_stream,
    "launch_feed_stream": feed.launch_feed_stream,
    "silent_satellites_stream": contacts.silent_satellites_stream,
    "first_contact_stream": contacts.first_contact_stream,
}
