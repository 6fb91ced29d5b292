"""The forecast's range, against redrawing the launches one by one."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fleetmart.operators.bootstrap import bootstrap_means
from fleetmart.plans.forecasting import interval_of
from fleetmart.plans.star import extend_history

HISTORY = "launch_id string, launch_name string, launch_date date, launch_number long, satellites_deployed long, satellites_in_orbit long, cumulative_deployed long, cumulative_in_orbit long"
START = dt.date(2020, 1, 1)


def made_up_history(spark, n, dateless=0, seed=5):
    pick = np.random.default_rng(seed)
    days, counts = np.cumsum(pick.integers(0, 30, n)), pick.integers(0, 60, n)
    dates = [START + dt.timedelta(days=int(d)) if i < n - dateless else None for i, d in enumerate(days)]
    totals = np.cumsum(counts)
    rows = [(f"l{i}", "x", dates[i], i + 1, int(counts[i]), int(counts[i]), int(totals[i]), int(totals[i])) for i in range(n)]
    return spark.createDataFrame(rows, HISTORY), dates, counts


@pytest.mark.parametrize("n, dateless", [(4, 0), (12, 2), (80, 0)])
def test_range_agrees_with_redrawn_launches(spark, n, dateless):
    history, dates, counts = made_up_history(spark, n, dateless)
    target, total = int(counts.sum()) + 900, int(counts.sum())
    out = interval_of(history, target=target, horizon=60, seed=3).orderBy("launch_number").collect()
    assert [r["launch_number"] for r in out] == list(range(n + 1, n + 61))
    gaps = np.array([np.nan] + [(b - a).days if a and b else np.nan for a, b in zip(dates, dates[1:])])
    drawn = np.random.default_rng(0).integers(0, n, (20_000, n))
    means = counts[drawn].mean(axis=1)
    mean_gaps = np.array([g[~np.isnan(g)].mean() for g in gaps[drawn] if not np.isnan(g).all()])
    last = max(d for d in dates if d)
    for r in out[::7]:
        step = r["launch_number"] - n
        sizes, days = np.rint(total + step * means), np.rint(step * mean_gaps)
        for low, high, values in ((r["in_orbit_low"], r["in_orbit_high"], sizes), ((r["date_low"] - last).days, (r["date_high"] - last).days, days)):
            # A value that several redraws share may stand for all their quantiles.
            assert np.quantile(values, 0.01, method="lower") <= low <= np.quantile(values, 0.10, method="higher")
            assert np.quantile(values, 0.90, method="lower") <= high <= np.quantile(values, 0.99, method="higher")
        assert r["target_share"] == pytest.approx((sizes >= target).mean(), abs=0.08)


def test_range_holds_the_plain_forecast_and_repeats(spark):
    history, _, counts = made_up_history(spark, 60)
    target = int(counts.sum()) * 2
    ranges = {r["launch_number"]: r for r in interval_of(history, target=target, horizon=100).collect()}
    forecast = extend_history(history, target, 100).where("is_projected").collect()
    assert len(forecast) > 40
    for r in forecast:
        found = ranges[r["launch_number"]]
        assert found["date_low"] <= r["launch_date"] <= found["date_high"] and found["in_orbit_low"] <= r["cumulative_in_orbit"] <= found["in_orbit_high"]
    again = interval_of(history.repartition(7, "launch_name", "launch_id"), target=target, horizon=100).collect()
    assert {r["launch_number"]: r for r in again} == ranges
    assert {r["launch_number"]: r for r in interval_of(history, target=target, horizon=100, seed=8).collect()} != ranges


def test_one_launch_or_none(spark):
    history, _, counts = made_up_history(spark, 1)
    row = interval_of(history, target=10**6, horizon=5).orderBy("launch_number").first()
    assert tuple(row) == (2, None, None, 2 * counts[0], 2 * counts[0], 0.0)
    assert interval_of(history.limit(0)).collect() == []


def test_a_replicate_draws_each_row_once_on_average(spark):
    rows = spark.range(4000).selectExpr("id", "cast(id % 2 as double) as odd", "cast(null as double) as nothing")
    means = bootstrap_means(rows, "id", ["odd", "nothing"], replicates=200).toPandas()
    assert len(means) == 200 and means["nothing"].isna().all()
    assert means["odd"].mean() == pytest.approx(0.5, abs=0.003) and means["odd"].std() == pytest.approx(0.5 / 4000**0.5, rel=0.2)
