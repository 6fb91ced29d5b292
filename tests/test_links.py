"""Broken links are paired as by taking the best of all pairs again and again."""

from __future__ import annotations

from pathlib import Path

import pytest

from fleetmart.operators import matching
from fleetmart.plans.links import dead_ids, payload_satellite_match, unlisted_satellites
from fleetmart.sources.tables import read_source
from tests.comparing import duckdb_over

ALL_PAIRS = """
with current as (
    select id, launch, try_cast("spaceTrack".NORAD_CAT_ID as int) norad
    from (select *, row_number() over (partition by id order by _sdc_sequence desc) n from satellites)
    where n = 1 and _sdc_deleted_at is null
), listed as (
    select distinct launch, id, cast(norad as int) norad
    from (select launch, id, unnest(norad_ids) norad from payloads) where norad is not null
)
select distinct levenshtein(s.norad::varchar, p.norad::varchar) edits, abs(s.norad - p.norad) difference, s.id, p.id, p.norad, s.norad
from current s join listed p using (launch)
where s.norad not in (select norad from listed)
  and p.norad not in (select cast("spaceTrack".NORAD_CAT_ID as int) from satellites where "spaceTrack".NORAD_CAT_ID is not null)
order by all
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("at_once", [200_000, 20])
def test_links_are_repaired_best_first(spark, data_root, scale, at_once, monkeypatch):
    source_dir = str(Path(data_root) / scale)
    if not Path(source_dir).exists() or (scale == "sf0.1" and at_once == 20):
        pytest.skip("no such tables, or covered by the smaller ones")
    monkeypatch.setattr(matching, "ONE_TASK_PAIRS", at_once)
    satellites, dead, expected = set(), set(), set()
    for edits, _, satellite, payload, listed, norad in duckdb_over(source_dir).sql(ALL_PAIRS).fetchall():
        if satellite not in satellites and (payload, listed) not in dead:
            satellites.add(satellite)
            dead.add((payload, listed))
            expected.add((satellite, norad, payload, listed, edits))
    rows = [tuple(r) for r in payload_satellite_match(spark, source_dir).collect()]
    assert expected and len(rows) == len(expected)
    assert set(rows) == expected


def test_numbers_of_all_satellites_are_not_broadcast(spark, sf0001):
    payloads, satellites = read_source(spark, sf0001, "payloads"), read_source(spark, sf0001, "satellites")
    for links in (unlisted_satellites(payloads, satellites), dead_ids(payloads, satellites)):
        assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
