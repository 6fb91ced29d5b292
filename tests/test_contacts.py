"""Alerts and contacts are the same however the feed is cut, and after every stop."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fleetmart.sources.schemas import source_schema
from fleetmart.streaming import contacts, feed

START = dt.datetime(2024, 1, 1)


def satellite(i, day, sequence=None, decayed=False, deleted=False, launch=None):
    at = START + dt.timedelta(days=day)
    return {
        "id": i, "_sdc_received_at": at, "_sdc_extracted_at": at, "_sdc_sequence": int(day * 1000) if sequence is None else sequence, "launch": launch,
        "spaceTrack": {"DECAY_DATE": "2024-01-05", "NORAD_CAT_ID": "7"} if decayed else {}, "_sdc_deleted_at": at if deleted else None,
    }


def write_file(spark, folder, name, source, records):
    """One file of made-up records; columns that they don't name are null."""
    schema = source_schema(source)
    rows = []
    for r in records:
        values = {**dict.fromkeys(schema.fieldNames()), **r}
        if values.get("spaceTrack") is not None:
            values["spaceTrack"] = tuple(values["spaceTrack"].get(f) for f in schema["spaceTrack"].dataType.fieldNames())
        rows.append(tuple(values[name] for name in schema.fieldNames()))
    staging = os.path.join(folder, f"_{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.link(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def cut(records, at, parts):
    """Records in order of the column ``at``, cut anywhere, also between equal moments."""
    records = sorted(records, key=lambda r: r[at])
    return [records[i * len(records) // parts : (i + 1) * len(records) // parts] for i in range(parts)]


def silences(records, silence=30):
    """Alerts from every satellite's own list of records."""
    out, newest = set(), max(r["_sdc_received_at"] for r in records)
    for i in {r["id"] for r in records}:
        own = sorted((r for r in records if r["id"] == i), key=lambda r: r["_sdc_received_at"])
        moments = sorted({r["_sdc_received_at"] for r in own})
        for at, until in zip(moments, [*moments[1:], newest]):
            known = [r for r in own if r["_sdc_received_at"] <= at]
            if until - at > dt.timedelta(days=silence) and not any(r["spaceTrack"].get("DECAY_DATE") or r["_sdc_deleted_at"] for r in known):
                out.add((i, at, max(r["_sdc_sequence"] for r in known if r["_sdc_received_at"] == at)))
    return out


@pytest.fixture()
def feed_dir(scratch):
    os.makedirs(f"{scratch}/feed")
    return f"{scratch}/feed"


@pytest.fixture(scope="module")
def records():
    pick = random.Random(2)
    rows = [satellite(f"s{pick.randrange(25)}", pick.randrange(300), pick.randrange(10**6), pick.random() < 0.05, pick.random() < 0.05) for _ in range(150)]
    # Exactly 30 days apart is no silence; a little more is one.
    rows += [satellite("edge", 10), satellite("edge", 40), satellite("edge", 70.001), satellite("last", 300), satellite("decayed", 5, decayed=True), satellite("decayed", 100)]
    return rows + rows[:15]


@pytest.mark.parametrize("parts, stop", [(1, 1), (4, 2), (7, 3)])
def test_silences_do_not_depend_on_batches(spark, scratch, feed_dir, records, parts, stop):
    files = cut(records, "_sdc_received_at", parts)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    for i, rows in enumerate(files):
        write_file(spark, feed_dir, f"f{i}", "satellites", rows)
        os.utime(f"{feed_dir}/f{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        if i + 1 in (stop, parts):  # the job stops after some files and starts again
            contacts.run_silence_alerts(spark, feed_dir, table, checkpoint, "f*.parquet", 1)
    out = [tuple(r) for r in contacts.read_silence_alerts(spark, table).collect()]
    assert len(out) == len(set(out)) and set(out) == silences(records)


@pytest.mark.parametrize("launches_first", [True, False, None])
def test_first_contacts_equal_the_join_of_whole_tables(spark, scratch, feed_dir, launches_first):
    pick = random.Random(6)
    launches = [{"id": f"l{i}", "name": "x", "date_utc": START + dt.timedelta(days=pick.randrange(300))} for i in range(12)]
    launches += [{"id": "undated", "name": "x", "date_utc": None}]
    records = [satellite(f"s{pick.randrange(60)}", pick.randrange(420), pick.randrange(10**6), pick.random() < 0.1, pick.random() < 0.1, pick.choice([None, "undated", "gone", *[f"l{i}" for i in range(12)]])) for _ in range(500)]
    limit = START + dt.timedelta(days=50)
    launches += [{"id": "edge", "name": "x", "date_utc": limit}]
    records += [satellite("a", 140, launch="edge"), satellite("b", 140.001, launch="edge"), satellite("c", 50, launch="edge"), satellite("d", 49.999, launch="edge")]
    expected = {}
    for launch in launches:
        for r in records:
            if launch["date_utc"] and r["launch"] == launch["id"] and dt.timedelta(0) <= r["_sdc_received_at"] - launch["date_utc"] <= dt.timedelta(days=90):
                key = (launch["id"], r["id"])
                expected[key] = min(expected.get(key, (launch["date_utc"], r["_sdc_received_at"])), (launch["date_utc"], r["_sdc_received_at"]))
    dated = cut([x for x in launches if x["date_utc"]], "date_utc", 3)
    steps = [("launches", i, rows) for i, rows in enumerate([*dated[:2], dated[2] + launches[12:13]])], [("satellites", i, rows) for i, rows in enumerate(cut(records, "_sdc_received_at", 3))]
    order = steps[0] + steps[1] if launches_first else steps[1] + steps[0] if launches_first is False else [s for pair in zip(*steps) for s in pair]
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    write_file(spark, feed_dir, "launches_", "launches", [])
    write_file(spark, feed_dir, "satellites_", "satellites", [])
    for n, (source, i, rows) in enumerate(order):
        write_file(spark, feed_dir, f"{source}{i}", source, rows)
        if n % 2 or n == len(order) - 1:
            contacts.run_first_contacts(spark, feed_dir, table, checkpoint)
    out = contacts.read_first_contacts(spark, table).collect()
    assert len(out) == len(expected)
    for r in out:
        launched, received = expected[r["launch_id"], r["satellite_id"]]
        assert (r["launch_date_utc"], r["first_received_at"]) == (launched, received)
        assert r["hours_to_contact"] == pytest.approx((received - launched).total_seconds() / 3600)


@pytest.mark.parametrize("parts", [1, 2])
def test_a_decay_alert_keeps_the_record_received_first(spark, scratch, feed_dir, parts):
    late, early = satellite("a", 9, 3, decayed=True), satellite("a", 1, 5, decayed=True)
    for i, rows in enumerate([[late, early]] if parts == 1 else [[early], [late]]):
        write_file(spark, feed_dir, f"f{i}", "satellites", rows)
        feed.run_decay_alerts(spark, feed_dir, f"{scratch}/table", f"{scratch}/checkpoint", "f*.parquet")
    assert [r["alert_sequence"] for r in feed.read_decay_alerts(spark, f"{scratch}/table").collect()] == [5]
