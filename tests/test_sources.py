"""Sources stored as folders, build ids, and lines that must be quarantined."""

from __future__ import annotations

import os

from fleetmart.plans import satellites
from fleetmart.sources.json_load import CORRUPT, parse_json_source
from fleetmart.sources.publish import committed_build, publish_table
from fleetmart.streaming import feed


def test_streams_read_a_folder_of_part_files(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/satellites.parquet").repartition(3).write.parquet(f"{scratch}/satellites.parquet")
    for stream in (feed.satellite_state_stream, feed.satellites_received_hourly, feed.decay_alerts_stream, feed.launch_feed_stream):
        one, many = stream(spark, sf0001), stream(spark, scratch)
        assert one.count() == many.count() > 0


def test_build_ids_match_exactly(spark, scratch):
    publish_table(spark.range(1), scratch, "t", "run1")
    assert committed_build(spark, scratch, "t", "run") is None
    publish_table(spark.range(2), scratch, "t", "run1")
    assert committed_build(spark, scratch, "t", "run1") is not None


def test_lines_that_hold_no_single_fitting_object_are_quarantined(spark, scratch):
    # Made-up capsule records, most of them damaged on purpose.
    lines = ['{"id":"a"}', '{"id":"e"} trailing', '{"id":"b"} {"id":"c"}', '[{"id":"b"},{"id":"c"}]', '{"id": 5}', '{"id":"x', ""]
    os.makedirs(f"{scratch}/capsules")
    with open(f"{scratch}/capsules/part.json", "w") as out:
        out.write("\n".join(lines))
    rows = parse_json_source(spark, f"{scratch}/capsules", "capsules").select("id", CORRUPT).collect()
    assert [r["id"] for r in rows if r[CORRUPT] is None] == ["a"]
    assert sorted(r[CORRUPT] for r in rows if r[CORRUPT] is not None) == sorted(lines[1:6])


def test_a_rocket_id_without_a_rocket_counts_as_none(spark, sf0001, scratch):
    for name in ("satellites", "launches", "rockets"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "rockets":
            table = table.limit(0)
        table.write.parquet(f"{scratch}/{name}.parquet")
    rows = satellites.satellites_by_rocket(spark, scratch).collect()
    assert [r["rocket_id"] for r in rows] == [None]
