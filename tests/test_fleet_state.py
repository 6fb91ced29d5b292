"""The fleet at earlier moments, against looking every record up again."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetmart.operators.asof import with_state_before
from fleetmart.plans.fleet_state import fleet_at

START = dt.datetime(2024, 1, 1)
RECORDS = "id string, _sdc_extracted_at timestamp_ntz, _sdc_sequence long, _sdc_deleted_at timestamp_ntz, spaceTrack struct<DECAY_DATE: string>, height_km double"


def hours(n):
    return START + dt.timedelta(hours=n)


def test_state_before_is_carried_across_ranges(spark):
    pick = random.Random(1)
    rows = [(("hot" if pick.random() < 0.7 else f"k{pick.randrange(5)}"), pick.randrange(200), i, (pick.randrange(1000), i)) for i in range(400)]
    log = spark.createDataFrame(rows, "key string, at int, n int, state struct<a: int, b: int>")
    out = with_state_before(log, "key", ["at", "n"], "state", partitions=16)
    assert out.columns == ["key", "at", "n", "state", "state_before"]
    got = {r["n"]: r["state_before"] and tuple(r["state_before"]) for r in out.collect()}
    assert got == {n: max((s for k, t, m, s in rows if k == key and (t, m) < (at, n)), default=None) for key, at, n, _ in rows}
    # The hot key was spread over several ranges.
    ranges = log.repartitionByRange(16, "key", "at", "n").where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert ranges > 5


@pytest.mark.parametrize("seed", range(3))
def test_fleet_equals_a_lookup_of_every_record(spark, seed):
    pick = random.Random(seed)
    records = []
    for i in range(220):
        at = pick.randrange(400)
        # Sequences mostly follow the extraction; some records are late.
        sequence = at * 10 + pick.randrange(10) if pick.random() < 0.9 else pick.randrange(4000)
        deleted = hours(pick.randrange(500)) if pick.random() < 0.1 else None
        decay = pick.choice([None, None, ((hours(pick.randrange(600)).date().isoformat()),)[0]])
        track = None if pick.random() < 0.05 else (decay,)
        records.append(("hot" if pick.random() < 0.3 else f"s{pick.randrange(30)}", hours(at), sequence * 1000 + i, deleted, track, pick.choice([None, round(pick.uniform(200, 600), 6)])))
    records += records[:20]  # loaded twice
    moments = [(f"m{i}", hours(pick.randrange(-20, 620))) for i in range(60)] + [("same", hours(100)), ("also", hours(100)), ("midnight", hours(240))]
    got = fleet_at(spark.createDataFrame(moments, "name string, at timestamp_ntz"), "at", spark.createDataFrame(records, RECORDS), partitions=8).collect()
    assert len(got) == len(moments)
    for row in got:
        latest = {}
        for r in records:
            if r[1] <= row["at"] and (r[0] not in latest or r[2] > latest[r[0]][2]):
                latest[r[0]] = r
        fleet = [r for r in latest.values() if r[3] is None or r[3] > row["at"]]
        orbit = [r for r in fleet if r[4] is None or r[4][0] is None or dt.date.fromisoformat(r[4][0]) > row["at"].date()]
        heights = [r[5] for r in orbit if r[5] is not None]
        assert (row["satellites_tracked"], row["satellites_in_orbit"]) == (len(fleet), len(orbit))
        assert row["mean_height_km"] == (pytest.approx(sum(heights) / len(heights), rel=1e-12) if heights else None)


def test_without_records_the_fleet_is_empty(spark):
    moments = spark.createDataFrame([("a", START)], "name string, at timestamp_ntz")
    row = fleet_at(moments, "at", spark.createDataFrame([], RECORDS)).first()
    assert tuple(row)[2:] == (0, 0, None)
