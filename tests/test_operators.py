"""Generic operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetmart.operators.changelog import latest_per_key
from fleetmart.operators.graph import connected_components
from fleetmart.operators.quality import DataTest, quality_report
from fleetmart.operators.series import running_totals
from fleetmart.sources.publish import publish_table, read_published
from fleetmart.sources.tables import EmptySource, SchemaMismatch, load_sources, read_source


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_running_totals_equal_a_global_window(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (f"id{i:03d}", None if rng.random() < 0.1 else rng.randint(0, 20), rng.randint(0, 9), rng.randint(0, 3))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, d int, a int, b int")
    order = [F.col("d").asc_nulls_last(), F.col("k").asc_nulls_last()]
    got = running_totals(df, order, {"ca": "a", "cb": "b"}, "n", partitions)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "k", "d", "a", "b",
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("n"),
        F.sum("a").over(w).alias("ca"),
        F.sum("b").over(w).alias("cb"),
    )
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_quality_checks_count_failures(spark):
    values = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v int")
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "c int")
    parent = spark.createDataFrame([(1,), (1,)], "p int")
    tests = [
        DataTest("values", "v", "unique", "error"),
        DataTest("values", "v", "not_null", "error"),
        DataTest("child", "c", "relationships", "warn", "parent", "p"),
        DataTest("parent", "p", "not_null", "error"),
    ]
    report = quality_report(tests, {"values": values, "child": child, "parent": parent}).collect()
    got = {(r.table_name, r.test): (r.failures, r.status) for r in report}
    assert got == {
        ("values", "unique"): (1, "error"),
        ("values", "not_null"): (2, "error"),
        ("child", "relationships"): (2, "warn"),
        ("parent", "not_null"): (0, "pass"),
    }


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    vertices = [f"v{i:03d}" for i in range(200)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
    edges += [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(100, 140)]
    got = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "v string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    want = _union_find(vertices, edges)
    assert {r.v: r.component for r in got.collect()} == want


def test_latest_per_key_ignores_order_and_repeats(spark):
    rows = [("a", 1, None, "old"), ("a", 3, None, "new"), ("a", 2, None, "mid"), ("a", 3, None, "new"),
            ("b", 5, "x", "gone"), ("b", 4, None, "kept?"), ("c", 1, None, "only")]
    df = spark.createDataFrame(rows, "id string, seq long, deleted string, v string")
    out = {r.id: r.v for r in latest_per_key(df, "id", "seq", "deleted").collect()}
    assert out == {"a": "new", "c": "only"}
    shuffled = df.orderBy(F.rand(3)).repartition(3)
    again = {r.id: r.v for r in latest_per_key(shuffled, "id", "seq", "deleted").collect()}
    assert again == out


def test_publish_replaces_and_ignores_uncommitted_builds(spark, scratch):
    root = os.path.join(scratch, "wh")
    publish_table(spark.createDataFrame([(1,)], "n int"), root, "t", "20000101000000000000-a")
    publish_table(spark.createDataFrame([(2,), (3,)], "n int"), root, "t", "20000102000000000000-b")
    os.makedirs(os.path.join(root, "t", "build=20990101000000000000-c"))
    assert sorted(r.n for r in read_published(spark, root, "t").collect()) == [2, 3]


def test_load_sources_rejects_a_schema_mismatch(spark, sf0001, scratch):
    bad_dir = os.path.join(scratch, "src")
    read_source(spark, sf0001, "capsules").withColumn("extra", F.lit(1)).write.parquet(
        os.path.join(bad_dir, "capsules.parquet")
    )
    with pytest.raises(SchemaMismatch):
        load_sources(spark, bad_dir, os.path.join(scratch, "raw"), names=["capsules"])


def test_load_sources_fails_on_an_empty_source(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    read_source(spark, sf0001, "capsules").limit(0).write.parquet(os.path.join(src, "capsules.parquet"))
    read_source(spark, sf0001, "crew").write.parquet(os.path.join(src, "crew.parquet"))
    with pytest.raises(EmptySource):
        load_sources(spark, src, os.path.join(scratch, "raw"), names=["crew", "capsules"])


def test_load_sources_counts_rows(spark, sf0001, scratch):
    report = {r.table_name: r.rows for r in load_sources(spark, sf0001, os.path.join(scratch, "raw")).collect()}
    assert report["satellites"] == read_source(spark, sf0001, "satellites").count()
    assert len(report) == 9


def test_resumed_star_build_keeps_committed_tables(spark, sf0001, scratch):
    import datetime as dt

    from fleetmart.plans.build import publish_star_schema
    from fleetmart.sources.publish import published_path

    wh = os.path.join(scratch, "wh")
    as_of = dt.date(2027, 1, 9)
    build_id = "20270109000000000000-resume"
    first = publish_star_schema(spark, sf0001, wh, as_of, build_id=build_id)
    kept = published_path(spark, wh, "stg_capsules")
    # A stopped write of the forecast: a folder without its commit marker.
    os.makedirs(os.path.join(wh, "fact_forecast", f"build={build_id}-retry001"))
    again = publish_star_schema(spark, sf0001, wh, as_of, build_id=build_id)
    assert first == again
    assert published_path(spark, wh, "stg_capsules") == kept
    assert read_published(spark, wh, "fact_forecast").count() > 0


def test_json_text_is_unquoted_or_null(spark):
    from fleetmart.functions.json import json_text

    texts = ['{"a": "two \\"words\\""}', '{"a": 12.5}', '{"a": true}', '{"a": null}', '{"A": "x"}', '{"a": "cut', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", json_text("t", "$.a").alias("v")).collect()
    assert {r["i"]: r["v"] for r in rows} == {0: 'two "words"', 1: "12.5", 2: "true", 3: None, 4: None, 5: None, 6: None}
