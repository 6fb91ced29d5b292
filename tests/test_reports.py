"""Reports on small hand-made source folders, including odd rows."""

from __future__ import annotations

import datetime as dt
import os

from fleetmart.plans import forecasting, reports, satellites, tracking
from fleetmart.sources.schemas import source_schema


def write_sources(spark, folder, tables):
    """Write each table's rows (dicts; missing columns NULL) as a raw source."""
    for name, rows in tables.items():
        schema = source_schema(name)
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_crew_flights_with_malformed_manifests(spark, scratch):
    # Made-up crew manifests: one valid, one malformed, one not a list.
    src = write_sources(
        spark,
        scratch,
        {
            "crew": [
                {"id": "m1", "name": "A", "launches": ["L1", "L1", "L2"]},
                {"id": "m2", "name": "B", "launches": []},
                {"id": "m3", "name": "C", "launches": None},
            ],
            "launches": [
                {"id": "L1", "name": "one", "net": False, "upcoming": False,
                 "date_utc": dt.datetime(2020, 5, 30, 19, 22), "crew": '[{"crew": "m1", "role": "x"}, {"crew": "m2"}]'},
                {"id": "L2", "name": "two", "net": False, "upcoming": False,
                 "date_utc": dt.datetime(2021, 1, 1), "crew": '[{"crew": "m1"'},
                {"id": "L3", "name": "three", "net": False, "upcoming": False,
                 "date_utc": dt.datetime(2019, 1, 1), "crew": '{"crew": "m3"}'},
            ],
        },
    )
    got = {r.crew_id: (r.listed_launches, r.manifest_launches, r.agree, r.first_launch_date)
           for r in reports.crew_flights(spark, src).collect()}
    assert got == {
        "m1": (2, 1, False, dt.date(2020, 5, 30)),
        "m2": (0, 1, False, dt.date(2020, 5, 30)),
        "m3": (0, 0, True, None),
    }


def test_capsule_reuse_counts_a_repeated_listing_once(spark, scratch):
    src = write_sources(
        spark,
        scratch,
        {
            "capsules": [
                {"id": "c1", "reuse_count": 1},
                {"id": "c2", "reuse_count": None},
                {"id": "c3", "reuse_count": 0},
            ],
            "launches": [
                {"id": "L1", "name": "a", "net": False, "upcoming": False, "capsules": ["c1", "c1"]},
                {"id": "L2", "name": "b", "net": False, "upcoming": False, "capsules": ["c1", None]},
                {"id": "L3", "name": "c", "net": False, "upcoming": False, "capsules": ["c2"]},
            ],
        },
    )
    got = {r.capsule_id: (r.flights, r.stated_reuse, r.observed_reuse, r.matches)
           for r in reports.capsule_reuse(spark, src).collect()}
    assert got == {"c1": (2, 1, 1, True), "c2": (1, None, 0, False), "c3": (0, 0, 0, True)}


def _track(norad, launch_date, decay):
    return (None, norad, None, None, None, None, launch_date, decay, None, None, None, "53.0", None, None, None)


def test_current_state_takes_the_latest_live_record(spark, scratch):
    ts = dt.datetime(2024, 1, 1)
    common = {"_sdc_extracted_at": ts, "_sdc_received_at": ts, "_sdc_batched_at": ts, "_sdc_sync_started_at": 1}
    src = write_sources(
        spark,
        scratch,
        {
            "satellites": [
                dict(common, id="s1", launch="L1", height_km=500.0, _sdc_sequence=1, spaceTrack=_track("1", "2020-01-01", None)),
                dict(common, id="s1", launch="L1", height_km=300.0, _sdc_sequence=3, spaceTrack=_track("1", "2020-01-01", "2023-01-01")),
                dict(common, id="s1", launch="L1", height_km=400.0, _sdc_sequence=2, spaceTrack=_track("1", "2020-01-01", None)),
                dict(common, id="s2", launch="L1", height_km=550.0, _sdc_sequence=5, spaceTrack=None),
                dict(common, id="s2", launch="L1", height_km=550.0, _sdc_sequence=5, spaceTrack=None),
                dict(common, id="s3", launch=None, height_km=None, _sdc_sequence=1, spaceTrack=_track("3", None, None)),
                dict(common, id="s4", launch="L2", _sdc_sequence=9, _sdc_deleted_at=ts, spaceTrack=_track("4", "2020-01-01", None)),
                dict(common, id="s4", launch="L2", _sdc_sequence=8, spaceTrack=_track("4", "2020-01-01", None)),
            ]
        },
    )
    merged = {r.satellite_id: (r.is_in_orbit, r.satellite_height_km, r.last_sequence)
              for r in satellites.satellites_merge(spark, src).collect()}
    assert merged == {"s1": (False, 300.0, 3), "s2": (True, 550.0, 5), "s3": (True, None, 1)}
    per_launch = {r.satellite_launch_id: (r.satellites, r.in_orbit, r.decayed, r.mean_height_km)
                  for r in satellites.satellites_per_launch(spark, src).collect()}
    assert per_launch == {"L1": (2, 1, 1, 425.0), None: (1, 1, 0, None)}


def test_failure_causes_skip_what_is_no_list_of_objects(spark, scratch):
    # Made-up failure records; some are damaged on purpose.
    common = {"name": "a", "net": False, "upcoming": False}
    src = write_sources(
        spark,
        scratch,
        {
            "launches": [
                dict(common, id="L1", rocket="r1", failures='[{"time": 10, "altitude": null, "reason": "valve"}, {"time": 20, "reason": "valve"}]'),
                dict(common, id="L2", rocket="r1", failures='[{"time": null, "reason": "valve"}, {"time": 5}, 7]'),
                dict(common, id="L3", rocket=None, failures='{"time": 1, "reason": "valve"}'),
                dict(common, id="L4", rocket=None, failures='[{"time": 1'),
                dict(common, id="L5", rocket=None, failures='[{"time": -3.5, "reason": " Valve"}]'),
                dict(common, id="L6", rocket="r1", failures="[]"),
                dict(common, id="L7", rocket="r1", failures=None),
            ]
        },
    )
    got = {(r.rocket_id, r.reason): (r.failures, r.launches, r.mean_time_s) for r in reports.launch_failure_causes(spark, src).collect()}
    assert got == {("r1", "valve"): (3, 2, 15.0), ("r1", None): (1, 1, 5.0), (None, " Valve"): (1, 1, -3.5)}


def test_history_and_drift_follow_each_satellite(spark, scratch):
    def record(seq, height, decay=None, launch="L1", month=1, **more):
        at = dt.datetime(2024, month, seq)
        times = {"_sdc_extracted_at": at, "_sdc_received_at": at, "_sdc_batched_at": at, "_sdc_sync_started_at": 1}
        return dict(times, id="s1", version="v1", launch=launch, height_km=height, _sdc_sequence=seq, spaceTrack=_track("1", "2020-01-01", decay)) | more

    rows = [record(3, 540.0, launch="L2"), record(1, 550.0), record(2, None), record(1, 550.0), record(5, 530.0, month=2), record(6, 500.0, id="s2", version=None)]
    src = write_sources(spark, scratch, {"satellites": rows})
    periods = [(r.first_sequence, r.satellite_launch_id, r.valid_from.day, r.valid_to and r.valid_to.day)
               for r in tracking.satellite_history(spark, src).where("satellite_id = 's1'").orderBy("first_sequence").collect()]
    assert periods == [(1, "L1", 1, 3), (3, "L2", 3, 5), (5, "L1", 5, None)]
    drift = sorted(tuple(r) for r in tracking.satellite_altitude_drift(spark, src).collect())
    assert drift == [(dt.date(2024, 1, 1), "v1", 1, 550.0, 540.0, -10.0), (dt.date(2024, 2, 1), "v1", 1, 540.0, 530.0, -10.0)]


def test_attrition_forecast_counts_a_satellite_with_two_states_once(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    meta = {"_sdc_extracted_at": at, "_sdc_received_at": at, "_sdc_batched_at": at, "_sdc_sync_started_at": 1}
    launch = {"net": False, "upcoming": False, "success": True}
    src = write_sources(
        spark,
        scratch,
        {
            "launches": [
                dict(launch, id="L1", name="a", date_utc=dt.datetime(2020, 1, 1), payloads=["p1"]),
                dict(launch, id="L2", name="b", date_utc=dt.datetime(2020, 1, 11), payloads=["p2"]),
            ],
            "payloads": [
                dict(meta, id="p1", name="Starlink 1", norad_ids=["1"], _sdc_sequence=1),
                dict(meta, id="p2", name="Starlink 2", norad_ids=["2"], _sdc_sequence=1),
            ],
            "satellites": [
                dict(meta, id="s1", _sdc_sequence=1, spaceTrack=_track("1", "2020-01-01", None)),
                dict(meta, id="s1", _sdc_sequence=2, spaceTrack=_track("1", "2020-01-01", "2020-01-31")),
                dict(meta, id="s2", _sdc_sequence=1, spaceTrack=_track("2", "2020-01-11", None)),
            ],
        },
    )
    (row,) = forecasting.forecast_with_attrition(spark, src, target=2, as_of=dt.date(2020, 3, 1)).collect()
    assert (row.satellites_per_launch, row.in_orbit_now) == (1.0, 1)
    assert row.reached_date == dt.date(2020, 3, 1) + dt.timedelta(days=10 * (row.reached_launch_number - 2))


def test_reports_on_launches_and_payloads(spark, scratch):
    at = dt.datetime(2024, 1, 5)
    meta = {"_sdc_extracted_at": at, "_sdc_received_at": at, "_sdc_batched_at": at, "_sdc_sync_started_at": 1, "_sdc_sequence": 1}
    launch = {"name": "a", "net": False, "upcoming": False}
    core = lambda name: (name, "1", "true", None)
    late = {"_sdc_received_at": at + dt.timedelta(hours=25)}
    src = write_sources(
        spark,
        scratch,
        {
            "rockets": [{"id": "r1", "name": "Alpha"}],
            "launches": [
                dict(launch, id="L1", rocket="r1", success=True, date_utc=dt.datetime(2020, 1, 1, 23), cores=[core("c1"), core("c1")]),
                dict(launch, id="L2", rocket="r1", success=False, date_utc=dt.datetime(2020, 1, 11, 1), cores=[core("c1"), core(None)]),
                dict(launch, id="L3", upcoming=True, cores=[core("c1")]),
                dict(launch, id="L4", rocket="unknown", success=True, date_utc=dt.datetime(2020, 3, 1), cores=[core("c1"), core("c2")]),
            ],
            "payloads": [
                dict(meta, id="p1", launch="L1", orbit="LEO", mass_kg=10.0, customers=["A", "A", "Fleet Operator"]) | late,
                dict(meta, id="p2", launch="L1", orbit="LEO", customers=["A", None]),
                dict(meta, id="p3", launch="unknown", mass_kg=5.0, _sdc_deleted_at=dt.datetime(2024, 2, 10)),
            ],
            "satellites": [
                dict(meta, id="s1", launch="L1", spaceTrack=_track("1", "2020-01-01", None)),
                dict(meta, id="s2", launch="L4", spaceTrack=_track("2", "2020-03-01", "2021-01-01")),
                dict(meta, id="s3", launch=None, spaceTrack=None),
            ],
            "cores": [], "landpads": [], "dragons": [],
        },
    )
    day = lambda month, d: dt.date(2020, month, d)

    def rows(job):
        return {tuple(r) for r in job(spark, src).collect()}

    assert rows(reports.launches_by_year) == {(2020, 3, 2, 1, 0, 0, 66.7), (None, 1, 0, 0, 1, 1, None)}
    assert rows(reports.rocket_launch_stats) == {
        ("r1", "Alpha", 2, 1, day(1, 1), day(1, 11)), ("unknown", None, 1, 1, day(3, 1), day(3, 1)), (None, None, 1, 0, None, None),
    }
    assert rows(reports.core_turnaround) == {
        ("c1", "L1", day(1, 1), 1, None, None), ("c1", "L2", day(1, 11), 2, "L1", 10), ("c1", "L4", day(3, 1), 3, "L2", 50), ("c2", "L4", day(3, 1), 1, None, None),
    }
    assert rows(reports.customer_payloads) == {("A", 2, 10.0, 1), ("Fleet Operator", 1, 10.0, 1)}
    assert rows(reports.payload_mass_by_orbit_year) == {("LEO", 2020, 2, 10.0, 1), (None, None, 1, 5.0, 0)}
    assert rows(reports.payload_customer_mix) == {(2020, 2, 1, 2, 1.5), (None, 1, 0, 0, 0.0)}
    assert rows(reports.late_arrivals) == {("payloads", dt.date(2024, 1, 1), 3, 1, 25.0), ("satellites", dt.date(2024, 1, 1), 3, 0, 0.0)}
    assert rows(reports.deleted_rows_report) == {("payloads", dt.date(2024, 2, 1), 1, 1)}
    assert rows(satellites.satellites_by_rocket) == {("r1", "Alpha", 1, 1), (None, None, 2, 1)}


def test_kept_satellite_table_merges_what_is_new(spark, scratch):
    def record(name, seq, day, **more):
        at = dt.datetime(2024, 1, day, 1, 2, 3, 456789)
        return dict({"_sdc_extracted_at": at, "_sdc_received_at": at, "_sdc_batched_at": at, "_sdc_sync_started_at": 1}, id=name, _sdc_sequence=seq, height_km=float(seq), **more)

    log = [
        record("a", 2, 1), record("b", 5, 1, _sdc_deleted_at=dt.datetime(2024, 1, 1)), record("c", 1, 2),
        record("a", 3, 3), record("b", 4, 3), record("c", 2, 4, _sdc_deleted_at=dt.datetime(2024, 1, 4)), record("d", 1, 4),
    ]
    schema, table = source_schema("satellites"), os.path.join(scratch, "kept")
    states = []
    for n in (3, 5, 7, 7):
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in log[:n]]
        satellites.merge_new_records(spark.createDataFrame(rows, schema), table, compact_every=2)
        states.append({(r.satellite_id, r.last_sequence) for r in satellites.merged_satellites(spark, table).collect()})
    assert states == [{("a", 2), ("c", 1)}, {("a", 3), ("c", 1)}, {("a", 3), ("d", 1)}, {("a", 3), ("d", 1)}]
