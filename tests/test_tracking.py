"""What the satellite change log tells, on small made-up records and against exact counts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmart.operators.nearby import close_pairs
from fleetmart.plans.satellites import fleet_cube
from fleetmart.plans.tracking import close_approaches, daily_tracked_ids, satellite_manoeuvres, tracked_between, tracked_by_months, tracked_ids_any_period
from fleetmart.sources.publish import read_published
from fleetmart.sources.schemas import source_schema
from fleetmart.sources.tables import read_source


def write_satellites(spark, folder, records):
    """A satellites table of records given as dictionaries; other columns are null."""
    schema = source_schema("satellites")
    track = schema["spaceTrack"].dataType.fieldNames()
    rows = []
    for r in records:
        values = {**dict.fromkeys(schema.fieldNames()), **r}
        if values["spaceTrack"] is not None:
            values["spaceTrack"] = tuple(values["spaceTrack"].get(f) for f in track)
        rows.append(tuple(values[name] for name in schema.fieldNames()))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/satellites.parquet")
    return str(folder)


def record(i, sequence, **columns):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(days=sequence)
    return {"id": i, "_sdc_sequence": sequence, "_sdc_extracted_at": at, "_sdc_received_at": at, **columns}


def test_manoeuvres_follow_the_sequence(spark, scratch):
    heights = {10: 350.0, 20: 352.0, 30: None, 40: 550.0, 50: 549.0}
    records = [record("a", n, height_km=h) for n, h in reversed(heights.items())]
    records += [records[0], record("b", 1, height_km=500.0), record("b", 2, height_km=550.0), record("c", 1, height_km=500.0), record("c", 2, height_km=550.5, _sdc_deleted_at=dt.datetime(2024, 1, 1))]
    out = sorted(tuple(r) for r in satellite_manoeuvres(spark, write_satellites(spark, scratch, records)).collect())
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    assert out == [("a", 40, day(40), 351.0, 549.5), ("c", 2, day(2), 500.0, 550.5)]


def test_unknown_values_stay_apart_from_totals(spark, scratch):
    track = {"LAUNCH_DATE": "2020-05-01", "SITE": "east"}
    records = [record("a", 1, version="v1", height_km=500.0, spaceTrack=track), record("b", 1, version=None, height_km=510.0, spaceTrack=track), record("c", 1, version="v1", spaceTrack=None), record("d", 1, version="v1", height_km=1.0, spaceTrack={**track, "DECAY_DATE": "2021-01-01"})]
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in fleet_cube(spark, write_satellites(spark, scratch, records)).collect()}
    assert rows[None, None, None, True, True, True] == (4, 3, 505.0)
    assert rows[None, None, None, False, True, True] == (1, 1, 510.0)
    assert rows["v1", None, None, False, True, True] == (3, 2, 500.0)
    assert rows["v1", None, None, False, False, False] == (1, 1, None)
    assert sum(v[0] for v in rows.values()) == 8 * 4


def test_any_period_is_answered_from_daily_sketches(spark, sf001, scratch):
    out = tracked_ids_any_period(spark, sf001, scratch).toPandas()
    tracked = read_source(spark, sf001, "satellites").select(F.to_date("_sdc_extracted_at").alias("day"), F.col("spaceTrack.NORAD_CAT_ID").alias("norad")).toPandas()
    tracked["month"] = [d.replace(day=1) for d in tracked["day"]]
    months = sorted(set(tracked["month"]))
    assert len(out) == len(months) * (len(months) + 1) // 2
    for first, last, found in out.sample(150, random_state=1).itertuples(index=False):
        exact = tracked[(tracked["month"] >= first) & (tracked["month"] <= last)]["norad"].nunique()
        assert found == pytest.approx(exact, rel=0.03)
    daily = read_published(spark, scratch, "daily_tracked_ids")
    assert daily.count() == tracked["day"].nunique()
    first, last = dt.date(2020, 2, 10), dt.date(2021, 9, 3)
    exact = tracked[(tracked["day"] >= first) & (tracked["day"] <= last)]["norad"].nunique()
    assert tracked_between(daily, F.lit(first), F.lit(last)).first()[0] == pytest.approx(exact, rel=0.03)


def test_days_without_ids_count_none(spark, scratch):
    records = [record("a", 1, spaceTrack=None), record("b", 70, spaceTrack={"NORAD_CAT_ID": "7"}), record("b", 71, spaceTrack={"NORAD_CAT_ID": "7"})]
    daily = daily_tracked_ids(read_source(spark, write_satellites(spark, scratch, records), "satellites"))
    rows = sorted(tuple(r) for r in tracked_by_months(daily).collect())
    assert rows == [(dt.date(2024, 1, 1), dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 1), dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 1), dt.date(2024, 3, 1), 1)]
    assert tracked_by_months(daily.limit(0)).collect() == []
    assert tracked_between(daily.limit(0), F.lit("2024-01-01").cast("date"), F.lit("2024-01-01").cast("date")).first()[0] == 0


def test_close_pairs_equal_all_pairs(spark):
    pick = np.random.default_rng(3)
    places = np.concatenate([pick.uniform(-40, 40, (300, 3)), pick.normal(0, 2, (60, 3)), np.zeros((2, 3)), [[10.0, 0, 0], [20.0, 0, 0]]])
    rows = [(i % 2, f"p{i:03}", *map(float, p)) for i, p in enumerate(places)]
    rows += [(2, "a", 10.0, 0.0, 0.0), (2, "b", 20.0, 0.0, 0.0), (2, "c", -1e-12, 0.0, 0.0)]
    out = close_pairs(spark.createDataFrame(rows, "g int, k string, x double, y double, z double"), "g", "k", 10.0).collect()
    expected = {(g, a, b): math.dist(p, q) for g, a, *p in rows for h, b, *q in rows if g == h and a < b and math.dist(p, q) <= 10}
    assert {tuple(r)[:3]: r["distance"] for r in out} == pytest.approx(expected) and len(out) == len(expected)


def test_approaches_across_the_date_line_and_the_pole(spark, scratch):
    def at(i, longitude, latitude, height=500.0, sequence=1, sync=7):
        return record(i, sequence, longitude=longitude, latitude=latitude, height_km=height, _sdc_sync_started_at=sync)

    records = [
        at("a", 179.9, 0.0), at("b", -179.9, 0.0), at("c", 180.1, 0.0), at("d", 10.0, 89.9), at("e", -170.0, 89.9), at("f", 50.0, 20.0, None),
        at("g", 50.0, 20.0, sequence=1), at("g", 50.0, 40.0, sequence=2), at("h", 50.0, 20.0), at("g", 50.0, 20.0, sync=8), at("h", 50.0, 20.0, sync=8), at("a", 179.9, 0.0),
    ]
    out = {tuple(r)[:3]: r["distance_km"] for r in close_approaches(spark, write_satellites(spark, scratch, records)).collect()}
    across = 2 * 6871 * math.sin(math.radians(0.1))
    assert out == pytest.approx({(7, "a", "b"): across, (7, "a", "c"): across, (7, "b", "c"): 0.0, (7, "d", "e"): across, (8, "g", "h"): 0.0}, abs=1e-6)
