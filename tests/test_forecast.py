"""The launch fact filter and the forecast on small made-up launch histories."""

from __future__ import annotations

import datetime as dt

from fleetmart.plans import star
from fleetmart.plans.forecasting import first_reaching

FACT_SCHEMA = (
    "launch_id string, launch_name string, launch_date_utc timestamp_ntz, launch_success boolean, "
    "satellite_id string, is_in_orbit boolean"
)


def fact_rows(spark, launches):
    """``launches``: (id, date, deployed, in_orbit, success); satellites are made up."""
    rows = []
    for lid, day, deployed, in_orbit, success in launches:
        ts = dt.datetime.combine(day, dt.time(12)) if day else None
        for k in range(deployed):
            rows.append((lid, f"name {lid}", ts, success, f"{lid}-s{k}", k < in_orbit))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def projected(df):
    return [r for r in df.orderBy("launch_number").collect() if r.is_projected]


def test_rounding_example(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True), ("b", dt.date(2020, 1, 11), 4, 3, True)])
    rows = projected(star.fact_forecast(fact, target=15))
    got = [
        (r.launch_number, r.launch_date, r.satellites_deployed, r.satellites_in_orbit, r.cumulative_deployed, r.cumulative_in_orbit)
        for r in rows
    ]
    assert got == [
        (3, dt.date(2020, 1, 21), 4, 2, 10, 8),
        (4, dt.date(2020, 1, 31), 4, 2, 14, 10),
        (5, dt.date(2020, 2, 10), 4, 2, 18, 12),
        (6, dt.date(2020, 2, 20), 4, 2, 21, 15),
    ]
    assert rows[0].launch_name == "Projected Launch #3" and rows[0].launch_id is None
    assert rows[0].launch_date_id == 20200121


def test_target_not_reached_within_horizon_projects_nothing(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True), ("b", dt.date(2020, 1, 11), 4, 3, True)])
    assert projected(star.fact_forecast(fact, target=15, horizon=3)) == []


def test_history_already_at_target_still_projects_one(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True), ("b", dt.date(2020, 1, 11), 4, 3, True)])
    forecast = star.fact_forecast(fact, target=5)
    assert [r.launch_number for r in projected(forecast)] == [3]
    answer = star.target_answer(forecast, target=5).collect()
    assert [r.launch_number for r in answer] == [2, 3]


def test_single_launch_projects_null_dates(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True)])
    rows = projected(star.fact_forecast(fact, target=15))
    assert len(rows) == 7 and all(r.launch_date is None for r in rows)


def test_no_history_gives_empty_forecast(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, False)])
    assert star.fact_forecast(fact, target=15).count() == 0


def test_gap_rounds_half_to_even(spark):
    fact = fact_rows(
        spark,
        [
            ("a", dt.date(2020, 1, 1), 1, 1, True),
            ("b", dt.date(2020, 1, 3), 1, 1, True),
            ("c", dt.date(2020, 1, 6), 1, 1, True),
        ],
    )
    rows = projected(star.fact_forecast(fact, target=7))
    assert [r.launch_date for r in rows] == [
        dt.date(2020, 1, 8),
        dt.date(2020, 1, 11),
        dt.date(2020, 1, 14),
        dt.date(2020, 1, 16),
    ]


def test_default_target(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 60, 60, True), ("b", dt.date(2020, 1, 11), 60, 60, True)])
    forecast = star.fact_forecast(fact)
    assert len(projected(forecast)) == 698
    (answer,) = star.target_answer(forecast).collect()
    assert (answer.launch_date, answer.launch_number, answer.cumulative_in_orbit) == (dt.date(2039, 2, 20), 700, 42000)


def test_same_day_launches_ordered_by_id_and_failures_left_out(spark):
    fact = fact_rows(
        spark,
        [
            ("b", dt.date(2020, 1, 1), 2, 2, True),
            ("a", dt.date(2020, 1, 1), 1, 1, True),
            ("c", dt.date(2020, 1, 2), 5, 0, None),
            ("d", None, 1, 1, True),
        ],
    )
    hist = [r for r in star.fact_forecast(fact, target=10**6).orderBy("launch_number").collect()]
    assert [(r.launch_id, r.launch_number, r.cumulative_deployed) for r in hist] == [
        ("a", 1, 1),
        ("b", 2, 3),
        ("d", 3, 4),
    ]


def test_fan_out_rows_count_each_satellite_once(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 1, True)])
    doubled = fact.unionByName(fact)
    (row,) = star.launch_history(doubled).collect()
    assert (row.satellites_deployed, row.satellites_in_orbit) == (3, 1)


def test_first_reaching_reports_nulls_when_never_reached(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True), ("b", dt.date(2020, 1, 11), 4, 3, True)])
    (hit,) = first_reaching(star.fact_forecast(fact, 15), 15).collect()
    assert (hit.reached_launch_number, hit.reached_in_orbit, hit.projected) == (6, 15, True)
    (miss,) = first_reaching(star.fact_forecast(fact, 15, horizon=3), 15).collect()
    assert miss.reached_date is None and miss.reached_launch_number is None and miss.projected is None


def test_constellation_name_filter(spark):
    bridge = spark.createDataFrame(
        [("p1", "Starlink-1"), ("p2", "STARLINK 2"), ("p3", "My Starlink"), ("p4", None), ("p5", " Starlink-7"),
         ("p6", "Ｓtarlink-9")],
        "payloads_id string, payloads_name string",
    )
    kept = sorted(r.payloads_id for r in star.constellation_payloads(bridge).collect())
    assert kept == ["p1", "p2"]


def test_forecast_plan_has_no_python_and_no_single_partition_window(spark):
    fact = fact_rows(spark, [("a", dt.date(2020, 1, 1), 3, 2, True), ("b", dt.date(2020, 1, 11), 4, 3, True)])
    plan = star.fact_forecast(fact)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    history_plan = star.launch_history(fact)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_rt_part" in history_plan.lower()
