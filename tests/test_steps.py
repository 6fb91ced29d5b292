"""Steps in series, against the full search over all ways to cut. Heights are made up."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from fleetmart.operators.steps import best_cuts, level_steps

START = dt.datetime(2024, 1, 1)


def full_search(values, penalty):
    """The best cuts by exact arithmetic: smallest total, fewest runs, earliest cuts."""
    n = len(values)
    one, two = [0], [0]
    for v in values:
        one.append(one[-1] + v)
        two.append(two[-1] + v * v)
    best = [(0, 0, ())]
    for t in range(1, n + 1):
        ways = []
        for s in range(t):
            cost, runs, cuts = best[s]
            squares = two[t] - two[s] - Fraction((one[t] - one[s]) ** 2, t - s)
            ways.append((cost + squares + penalty, runs + 1, cuts + ((s,) if s else ())))
        best.append(min(ways))
    return list(best[n][2])


@pytest.mark.parametrize("seed", range(300))
def test_cuts_equal_the_full_search(seed):
    pick = random.Random(seed)
    levels = [pick.randrange(0, 12) for _ in range(6)]
    values = [levels[i * 6 // 40] * 10 + pick.randrange(-9, 10) if seed % 2 else pick.randrange(4) for i in range(pick.randint(1, 40))]
    penalty = pick.choice([1, 2, 50, 800])
    cuts, level = best_cuts(enumerate(values), penalty)
    found = [cut[0][0] for cut in cuts]
    assert found == full_search(values, penalty)
    bounds = [0, *found, len(values)]
    means = [sum(values[a:b]) / (b - a) for a, b in zip(bounds, bounds[1:])]
    assert [cut[1] for cut in cuts] + [level] == pytest.approx(means)


def test_a_step_of_exactly_fifty_is_none():
    for base in (0.0, 350.123456, 551.9):
        assert best_cuts([(0, base), (1, base + 50)], 1250)[0] == []
        assert len(best_cuts([(0, base), (1, base + 50.001)], 1250)[0]) == 1


def test_steps_of_many_series(spark):
    pick = random.Random(4)
    series = {f"s{i}": [round(pick.gauss(500, 3), 6) for _ in range(pick.randint(1, 9))] for i in range(40)}
    series["moved"] = [350.0, 351.5, 349.0, 550.25, 551.0, 549.5, 550.0, 480.0, 481.0]
    series["long"] = [round(pick.gauss(400 + 100 * (i // 5000), 5), 6) for i in range(20_000)]
    rows = [(k, i * 10, v, START + dt.timedelta(hours=i), "x") for k, values in series.items() for i, v in enumerate(values)]
    rows += [("moved", 35, None, START, "x"), ("empty", 1, None, START, "x"), *[r for r in rows if r[0] == "moved"]]
    pick.shuffle(rows)
    readings = spark.createDataFrame(rows, "key string, position long, value double, moment timestamp_ntz, level_before string")
    out = sorted(tuple(r) for r in level_steps(readings, 1250.0).collect())
    moved = [r[1:] for r in out if r[0] == "moved"]
    assert [r[:2] for r in moved] == [(30, START + dt.timedelta(hours=3)), (70, START + dt.timedelta(hours=7))]
    assert [x for r in moved for x in r[2:]] == pytest.approx([350.5 - 1 / 3, 550.1875, 550.1875, 480.5])
    assert [r[1] for r in out if r[0] == "long"] == [50_000, 100_000, 150_000]
    assert {r[0] for r in out} == {"moved", "long"}
    assert level_steps(readings.limit(0), 1250.0).collect() == []
