"""Queries without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from fleetmart.plans import build, forecasting, reports, reuse, satellites, staging, star
from fleetmart.sources.tables import read_source

AS_OF = dt.date(2027, 1, 9)


def test_survival_curve_matches_kaplan_meier(spark, sf0001):
    cur = satellites.current_satellites(read_source(spark, sf0001, "satellites")).toPandas()
    got = satellites.survival_curve(spark, sf0001, AS_OF).toPandas()
    for version, group in cur.groupby(cur["satellite_version"].fillna("<null>")):
        g = group[group["st_launch_date"].notna() & (group["st_launch_date"] <= AS_OF)]
        durations, events = [], []
        for _, r in g.iterrows():
            event = r["st_decay_date"] is not None and r["st_decay_date"] == r["st_decay_date"] and r["st_decay_date"] <= AS_OF
            end = r["st_decay_date"] if event else AS_OF
            durations.append((end - r["st_launch_date"]).days)
            events.append(event)
        expected = []
        surv = 1.0
        for t in sorted({d for d, e in zip(durations, events) if e}):
            at_risk = sum(1 for d in durations if d >= t)
            ev = sum(1 for d, e in zip(durations, events) if e and d == t)
            surv *= 1 - ev / at_risk
            expected.append((t, at_risk, ev, surv))
        mine = got[got["satellite_version"].fillna("<null>") == version].sort_values("day")
        assert [(int(r.day), int(r.at_risk), int(r.events)) for r in mine.itertuples()] == [e[:3] for e in expected]
        assert np.allclose(mine["survival"].to_numpy(), [e[3] for e in expected], rtol=1e-12)


def test_growth_trend_matches_least_squares(spark, sf0001):
    hist = star.launch_history(star.StarInputs(spark, sf0001).fact()).where(F.col("launch_date").isNotNull()).toPandas()
    x = np.array([(d - dt.date(2000, 1, 1)).days for d in hist["launch_date"]], dtype=float)
    y = hist["cumulative_in_orbit"].to_numpy(dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    (row,) = forecasting.fleet_growth_trend(spark, sf0001).collect()
    assert row.rows_used == len(x)
    assert math.isclose(row.slope_per_day, slope, rel_tol=1e-9)
    assert math.isclose(row.intercept, intercept, rel_tol=1e-9, abs_tol=1e-6)
    assert math.isclose(row.r_squared, r2, rel_tol=1e-9)
    if slope > 0:
        days = math.ceil((42000 - intercept) / slope)
        assert row.target_date == dt.date(2000, 1, 1) + dt.timedelta(days=days)


def test_approximate_queries_stay_within_their_bounds(spark, sf001):
    sats = read_source(spark, sf001, "satellites")
    exact = (
        sats.groupBy(F.year(F.col("spaceTrack.LAUNCH_DATE").cast("date")).alias("launch_year"))
        .agg(F.count_distinct("spaceTrack.NORAD_CAT_ID").alias("n"))
        .toPandas()
        .set_index("launch_year")["n"]
    )
    approx = satellites.approx_distinct_norad_by_year(spark, sf001).toPandas().set_index("launch_year")["approx_ids"]
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n

    cur = satellites.current_satellites(sats).where(F.col("satellite_height_km").isNotNull()).toPandas()
    q = satellites.approx_height_quantiles(spark, sf001).toPandas()
    for r in q.itertuples():
        heights = np.sort(cur[cur["satellite_version"].fillna("<null>") == (r.satellite_version or "<null>")][
            "satellite_height_km"].to_numpy())
        assert r.n == len(heights)
        for p, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(heights))
            ranks = np.nonzero(heights == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * len(heights))
        assert r.p10 <= r.p50 <= r.p90


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = satellites.sample_satellites(spark, sf001, 0.01, 5).collect()
    b = satellites.sample_satellites(spark, sf001, 0.01, 5).collect()
    assert sorted(a) == sorted(b)
    n = satellites.satellites_merge(spark, sf001).count()
    ids = [r.satellite_id for r in a]
    assert len(ids) == len(set(ids))
    assert abs(len(ids) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_payload_name_audit(spark, scratch):
    # Made-up payload names exercising case, blanks, dashes and full-width letters.
    names = [("p1", "Starlink-1"), ("p2", " Starlink-7"), ("p3", "Ｓｔａｒｌｉｎｋ-9"), ("p4", "Rideshare + Starlink 3"),
             ("p5", "CRS-9"), ("p6", None), ("p7", "STARLINK 40")]
    src = os.path.join(scratch, "src")
    schema = read_source(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "payloads").schema
    base = {f.name: None for f in schema.fields}
    rows = []
    for pid, name in names:
        r = dict(base, id=pid, name=name, _sdc_sequence=1)
        rows.append(tuple(r[f.name] for f in schema.fields))
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, "payloads.parquet"))
    got = {r.payload_id: (r.strict, r.loose) for r in reports.payload_name_audit(spark, src).collect()}
    assert got == {"p2": (False, True), "p3": (False, True), "p4": (False, False)}


def test_reuse_components_match_union_find(spark, sf0001):
    launches = read_source(spark, sf0001, "launches").collect()
    cores = read_source(spark, sf0001, "cores").collect()
    nodes, edges = set(), []
    for l in launches:
        nodes.add(("launch", l.id))
        for c in l.cores or []:
            if c is not None and c.core is not None:
                nodes.add(("core", c.core))
                edges.append((("launch", l.id), ("core", c.core)))
    for c in cores:
        nodes.add(("core", c.id))
        for lid in c.launches or []:
            if lid is not None:
                nodes.add(("launch", lid))
                edges.append((("core", c.id), ("launch", lid)))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        smallest = min(m[1] for m in members)
        for m in members:
            expected[(m[1], m[0])] = (smallest, len(members))
    got = {(r.node_id, r.node_type): (r.component_id, r.component_size)
           for r in reuse.core_reuse_components(spark, sf0001).collect()}
    assert got == expected


def test_sensitivity_agrees_with_each_forecast(spark, sf0001):
    rows = {r.target: r for r in forecasting.forecast_sensitivity(spark, sf0001, (1000, 5000, 42000)).collect()}
    fact = star.StarInputs(spark, sf0001).fact()
    for target in (1000, 5000, 42000):
        hits = star.fact_forecast(fact, target).where(F.col("cumulative_in_orbit") >= target).orderBy("launch_number").limit(1).collect()
        if hits:
            assert rows[target].reached_launch_number == hits[0].launch_number
            assert rows[target].projected == hits[0].is_projected
        else:
            assert rows[target].reached_launch_number is None


def test_star_build_counts_match_the_models(spark, sf0001, scratch):
    counts = {r.table_name: r.rows for r in build.build_star_schema(spark, sf0001, os.path.join(scratch, "wh"), AS_OF).collect()}
    assert len(counts) == 19
    assert counts["fact_launches"] == star.fact_launches_job(spark, sf0001, AS_OF).count()
    assert counts["fact_forecast"] == star.fact_forecast_job(spark, sf0001).count()
    assert counts["stg_satellites"] == read_source(spark, sf0001, "satellites").count()


def test_payload_name_audit_matches_python_on_the_tables(spark, data_root):
    import unicodedata

    for scale in ("sf0.01", "odd"):
        source_dir = os.path.join(data_root, scale)
        got = {r.payload_id: (r.strict, r.loose) for r in reports.payload_name_audit(spark, source_dir).collect()}
        expected = {}
        for r in read_source(spark, source_dir, "payloads").select("id", "name").collect():
            if r.name is None:
                continue
            strict = r.name.lower().startswith("starlink")
            loose = unicodedata.normalize("NFKC", r.name).strip().lower().startswith("starlink")
            if strict != loose or ("starlink" in r.name.lower() and not strict and not loose):
                expected[r.id] = (strict, loose)
        assert got == expected


def test_forecast_with_attrition_matches_a_step_by_step_projection(spark, sf001):
    for target in (5000, 42000):
        (row,) = forecasting.forecast_with_attrition(spark, sf001, target=target, as_of=AS_OF).collect()
        cur = satellites.current_satellites(
            read_source(spark, sf001, "satellites"), ["st_launch_date", "st_decay_date"]
        ).toPandas()
        cur = cur[cur["st_launch_date"].notna() & (cur["st_launch_date"] <= AS_OF)]
        decayed = cur["st_decay_date"].notna() & (cur["st_decay_date"].map(lambda d: d is not None and d <= AS_OF))
        end = [d if e else AS_OF for d, e in zip(cur["st_decay_date"], decayed)]
        exposure = sum(max((e - l).days, 0) for e, l in zip(end, cur["st_launch_date"]))
        assert math.isclose(row.daily_decay_rate, decayed.sum() / exposure, rel_tol=1e-12)
        assert row.in_orbit_now == int((~decayed).sum())
        q = math.exp(-row.daily_decay_rate * row.mean_days_between_launches)
        fleet, reached = float(row.in_orbit_now), None
        for n in range(1, 1501):
            fleet = fleet * q + row.satellites_per_launch
            if round(fleet) >= target and reached is None:
                reached = n
                break
        if reached is None:
            assert row.reached_launch_number is None
        else:
            hist = star.launch_history(star.StarInputs(spark, sf001).deployments()).count()
            assert row.reached_launch_number == hist + reached


def test_refresh_publishes_all_tables_or_none(spark, sf0001, scratch, monkeypatch):
    from fleetmart.operators.quality import DataTest

    monkeypatch.setattr(build, "STAR_TESTS", [DataTest("dim_time", "sk_time_id", "unique", "error"), DataTest("dim_payloads", "payloads_mass_kg", "not_null", "warn")])
    first = build.refresh_warehouse(spark, sf0001, scratch, AS_OF).collect()
    assert len(first) == 19 and all(r.published and r.errors == 0 for r in first)
    assert {r.table_name for r in first if r.warnings} == {"dim_payloads"}
    released = build.released_warehouse(spark, scratch)
    monkeypatch.setattr(build, "STAR_TESTS", [DataTest("dim_payloads", "payloads_mass_kg", "not_null", "error")])
    second = build.refresh_warehouse(spark, sf0001, scratch, AS_OF).collect()
    assert [r.rows for r in second] == [r.rows for r in first] and not any(r.published for r in second)
    assert build.released_warehouse(spark, scratch) == released


def test_changes_of_a_refresh_count_copies_and_nulls(spark):
    schema = "a int, b array<string>"
    old = spark.createDataFrame([(1, ["x"]), (1, ["x"]), (1, ["x"]), (None, None), (2, ["y"])], schema)
    new = spark.createDataFrame([(1, ["x"]), (None, None), (2, ["z"])], schema)
    assert tuple(build.changed_rows(old, new).first()) == (5, 3, 1, 3)
    assert tuple(build.changed_rows(old.where("false"), old.where("false")).first()) == (0, 0, 0, 0)


def test_changes_are_counted_without_shuffling_whole_rows(spark):
    old = spark.createDataFrame([("x", None), ("x", "y")], "a string, b string")
    changes = build.changed_rows(old, old.select(F.col("b").alias("a"), F.col("a").alias("b")))
    assert tuple(changes.first()) == (2, 2, 2, 2)
    exchanges = [line for line in changes._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in line]
    assert exchanges and all("hashpartitioning(__hash" in line for line in exchanges)


def test_a_refresh_reports_what_late_records_change(spark, sf0001):
    cores = read_source(spark, sf0001, "cores")
    cutoff = cores.agg(F.expr("percentile_approx(_sdc_received_at, 0.5)")).first()[0]
    changes = {r.table_name: r for r in build.refresh_changes(spark, sf0001, cutoff, AS_OF).collect()}
    assert len(changes) == 19
    assert all(r.new_rows - r.old_rows == r.added - r.removed for r in changes.values())
    late = staging.stg_cores(cores.where(F.col("_sdc_received_at") > F.lit(cutoff).cast("timestamp_ntz"))).count()
    assert changes["stg_cores"].added == late > 0 and changes["stg_cores"].removed == 0
    assert changes["stg_launches"].added == changes["stg_launches"].removed == 0
