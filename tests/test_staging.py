"""Staging models on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetmart.functions.scalar import pct_one_decimal
from fleetmart.plans import staging
from fleetmart.sources.schemas import source_schema


def frame(spark, name, rows):
    """Rows for a raw source given as dicts; missing columns are NULL."""
    schema = source_schema(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_cores_keep_repeated_launches_and_childless_cores(spark):
    cores = frame(
        spark,
        "cores",
        [
            {"id": "c1", "serial": "B1", "launches": ["a", "a", "b"]},
            {"id": "c2", "serial": "B2", "launches": None},
            {"id": "c3", "serial": "B3", "launches": []},
            {"id": "c4", "serial": "B4", "launches": [None, "x"]},
        ],
    )
    rows = staging.stg_cores(cores).select("core_id", "launch_id").collect()
    got = sorted((r.core_id, r.launch_id or "") for r in rows)
    assert got == [("c1", "a"), ("c1", "a"), ("c1", "b"), ("c2", ""), ("c3", ""), ("c4", ""), ("c4", "x")]


def test_crew_launches_are_distinct_per_row(spark):
    crew = frame(
        spark,
        "crew",
        [
            {"id": "m1", "name": "A", "launches": ["a", "a", "b"]},
            {"id": "m2", "name": "B", "launches": []},
            {"id": "m1", "name": "A", "launches": ["a"]},
        ],
    )
    rows = staging.stg_crew(crew).select("crew_id", "launch_id").collect()
    assert sorted((r.crew_id, r.launch_id or "") for r in rows) == [
        ("m1", "a"),
        ("m1", "a"),
        ("m1", "b"),
        ("m2", ""),
    ]


def test_landpad_percentages(spark):
    pads = frame(
        spark,
        "landpads",
        [
            {"id": "p1", "name": "one", "landing_attempts": 16, "landing_successes": 1},
            {"id": "p2", "name": "two", "landing_attempts": 3, "landing_successes": 2},
            {"id": "p3", "name": "three", "landing_attempts": 0, "landing_successes": 0},
            {"id": "p4", "name": "four", "landing_attempts": None, "landing_successes": 1},
            {"id": "p5", "name": "five", "landing_attempts": 2, "landing_successes": 3},
        ],
    )
    got = {
        r.landpads_id: r.landpads_landing_success_pct
        for r in staging.stg_landpads(pads).collect()
    }
    assert got == {"p1": 6.3, "p2": 66.7, "p3": None, "p4": None, "p5": 150.0}


def test_percentage_rounds_halves_away_from_zero_exactly(spark):
    pairs = [(p, w) for w in range(1, 41) for p in range(-3, w + 3)]
    df = spark.createDataFrame(pairs, "p int, w int").select("p", "w", pct_one_decimal("p", "w").alias("pct"))
    for r in df.collect():
        exact = (Decimal(100) * r.p / r.w).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r.pct == float(exact), (r.p, r.w, r.pct, exact)


def test_launch_rows_are_the_product_of_three_lists(spark):
    launches = frame(
        spark,
        "launches",
        [
            {
                "id": "L1",
                "name": "one",
                "net": False,
                "upcoming": False,
                "payloads": ["p1", "p2"],
                "cores": [("c1", "1", "true", "pad"), None, ("c3", None, "false", None)],
                "capsules": None,
            },
            {"id": "L2", "name": "two", "net": False, "upcoming": True, "payloads": [], "cores": [], "capsules": []},
        ],
    )
    out = staging.stg_launches(launches)
    rows = out.collect()
    assert len([r for r in rows if r.launch_id == "L1"]) == 6
    assert all(r.capsule_id is None for r in rows)
    assert len([r for r in rows if r.launch_id == "L2"]) == 1
    typed = {(r.payload_id, r.core_id): (r.core_flight, r.landing_success) for r in rows if r.launch_id == "L1"}
    assert typed[("p1", "c1")] == (1, True)
    assert typed[("p2", None)] == (None, None)
    assert typed[("p1", "c3")] == (None, False)


def test_launch_leaf_that_does_not_cast_fails(spark):
    launches = frame(
        spark,
        "launches",
        [{"id": "L1", "name": "x", "net": False, "upcoming": False, "cores": [("c1", "one", None, None)]}],
    )
    with pytest.raises(Exception):
        staging.stg_launches(launches).collect()


def test_payload_rows_and_absent_dragon(spark):
    payloads = frame(
        spark,
        "payloads",
        [
            {
                "id": "P1",
                "customers": ["A", "B"],
                "norad_ids": ["1", "2", "3"],
                "nationalities": ["US"],
                "manufacturers": None,
                "dragon": None,
            },
            {
                "id": "P2",
                "customers": [],
                "dragon": ("cap", "1.5", None, "100", None, "true", None),
            },
        ],
    )
    rows = staging.stg_payloads(payloads).collect()
    p1 = [r for r in rows if r.payloads_id == "P1"]
    assert len(p1) == 6
    assert all(r.manufacturer is None and r.dragon_capsule_id is None for r in p1)
    assert sorted({r.norad_id for r in p1}) == [1, 2, 3]
    (p2,) = [r for r in rows if r.payloads_id == "P2"]
    assert (p2.dragon_capsule_id, p2.dragon_mass_returned_kg, p2.dragon_flight_time_sec) == ("cap", 1.5, 100)
    assert p2.dragon_water_landing is True and p2.dragon_land_landing is None


def test_rocket_capacities(spark):
    rockets = frame(
        spark,
        "rockets",
        [
            {"id": "r1", "name": "empty", "payload_weights": []},
            {"id": "r2", "name": "nulls", "payload_weights": None},
            {"id": "r3", "name": "mars", "payload_weights": [("mars", "5", "11")]},
            {
                "id": "r4",
                "name": "two leo",
                "engines": ("9", "merlin", "1D", "octaweb", ("282", "311"), "2"),
                "payload_weights": [("leo", "10", "30"), ("leo", "20", "25"), ("gto", None, "7")],
            },
        ],
    )
    rows = {r.rocket_id: r for r in staging.stg_rockets(rockets).collect()}
    assert sorted(rows) == ["r3", "r4"]
    r3 = rows["r3"]
    assert (r3.payload_leo_kg, r3.payload_leo_lb, r3.payload_gto_kg, r3.payload_gto_lb) == (None,) * 4
    r4 = rows["r4"]
    assert (r4.payload_leo_kg, r4.payload_leo_lb, r4.payload_gto_kg, r4.payload_gto_lb) == (20, 30, None, 7)
    assert (r4.engines_number, r4.isp_sea_level, r4.isp_vacuum, r4.engine_loss_max) == (9, 282, 311, 2)


def _tracking(decay):
    return (None, "44000", None, None, None, None, "2020-01-01", decay, None, None, None, None, None, None, None)


def test_in_orbit_flag(spark):
    sats = frame(
        spark,
        "satellites",
        [
            {"id": "s1", "spaceTrack": _tracking("2021-05-01"), "_sdc_sequence": 1},
            {"id": "s2", "spaceTrack": _tracking(None), "_sdc_sequence": 1},
            {"id": "s3", "spaceTrack": None, "_sdc_sequence": 1, "_sdc_deleted_at": dt.datetime(2021, 1, 1)},
        ],
    )
    got = {r.satellite_id: (r.is_in_orbit, r.st_decay_date) for r in staging.stg_satellites(sats).collect()}
    assert got == {"s1": (False, dt.date(2021, 5, 1)), "s2": (True, None), "s3": (True, None)}


def test_bad_norad_id_fails(spark):
    bad = list(_tracking(None))
    bad[1] = "1.5"
    sats = frame(spark, "satellites", [{"id": "s1", "spaceTrack": tuple(bad), "_sdc_sequence": 1}])
    with pytest.raises(Exception):
        staging.stg_satellites(sats).collect()


def test_calendar_rows(spark):
    cal = staging.stg_calendar(spark, dt.date(2024, 2, 29))
    first = cal.where(F.col("_date") == dt.date(2023, 1, 1)).first()
    assert (first.year, first.calendar_week_name, first.day_n, first.weekday, first.is_weekday) == (2023, 52, 0, 7, 0)
    assert (first.sk_time_id, first.month_description, first.weekday_description) == (20230101, "January", "Sunday")
    assert (first.quarter_description, first.half_year_descr, first.half_year) == ("1. Quarter", "1. Halfyear", 1)
    bounds = cal.agg(F.min("_date").alias("lo"), F.max("_date").alias("hi"), F.count("*").alias("n")).first()
    assert bounds.lo == dt.date(2000, 1, 1) and bounds.hi == dt.date(2027, 2, 28)
    assert bounds.n == (dt.date(2027, 2, 28) - dt.date(2000, 1, 1)).days + 1
