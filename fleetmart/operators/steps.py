"""Find where a series changes its level for good."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Totals closer than this are equal but for rounding.
TIE = 1e-6


class _Run:
    """The last run of one way to cut the series: where it began and its readings."""

    __slots__ = ("cost", "runs", "cut", "n", "mean", "squares")

    def __init__(self, cost: float, runs: int, cut: tuple | None):
        # A cut is (the run's first reading, mean of the run before, the cut before).
        self.cost, self.runs, self.cut = cost, runs, cut
        self.n, self.mean, self.squares = 0, 0.0, 0.0

    def add(self, value: float) -> None:
        self.n += 1
        change = value - self.mean
        self.mean += change / self.n
        self.squares += change * (value - self.mean)

    def cuts(self) -> list[tuple]:
        found, cut = [], self.cut
        while cut is not None:
            found.append(cut)
            cut = cut[2]
        return found[::-1]

    def is_better(self, other: _Run) -> bool:
        """Whether the total is smaller; on a tie fewer runs, then earlier cuts."""
        difference = self.cost + self.squares - other.cost - other.squares
        if abs(difference) > TIE:
            return difference < 0
        if self.runs != other.runs:
            return self.runs < other.runs
        return [c[0][0] for c in self.cuts()] < [c[0][0] for c in other.cuts()]


def best_cuts(readings: Iterable[tuple], penalty: float) -> tuple[list[tuple], float]:
    """Cut a series so that squared deviations from each run's mean, plus ``penalty`` per
    run, are smallest. ``readings`` are (position, value, ...) in order. Returns the cuts
    as (first reading, mean before, ...) and the last run's mean.

    For every possible mean of the last run only the best way to cut is kept (functional
    pruning), usually a handful however long the series is. The result is that of the
    full search.
    """
    ways, best = [], None
    for reading in readings:
        if best is None:
            ways = [(-inf, inf, _Run(penalty, 1, None))]
        else:
            # A new run may begin here. It takes over all means for which it is cheaper.
            total = best.cost + best.squares + penalty
            new = _Run(total, best.runs + 1, (reading, best.mean, best.cut))
            kept, reached = [], -inf
            for low, high, run in ways:
                room = (total - run.cost - run.squares) / run.n
                if room < -TIE:
                    continue
                reach = sqrt(max(room, 0.0))
                low, high = max(low, run.mean - reach), min(high, run.mean + reach)
                if low <= high:
                    if reached < low:
                        kept.append((reached, low, new))
                    kept.append((low, high, run))
                    reached = high
            kept.append((reached, inf, new))
            ways = kept
        runs = {id(run): run for _, _, run in ways}.values()
        best = None
        for run in runs:
            run.add(reading[1])
            if best is None or run.is_better(best):
                best = run
    return (best.cuts(), best.mean) if best else ([], 0.0)


def _series(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows (key, position, value, moment) without repeated positions of a key."""
    last = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] != last:
                yield row
            last = row[:2]


def level_steps(readings: DataFrame, penalty: float) -> DataFrame:
    """Steps in the series of (key, position, value, moment), of types string, long,
    double and timestamp_ntz.

    Returns one row per run of readings but each key's first: key, first_position,
    changed_at, level_before and level_after. Null values are passed over, and rows equal
    in key and position count once. A series whose squared deviations don't exceed the
    penalty has no steps, so only the others are sorted. They are read row by row: a task
    holds the cuts of one series, not its readings.
    """
    known = readings.select("key", "position", "value", "moment").where("value is not null")
    varied = known.groupBy("key").agg((F.var_pop("value") * F.count("*")).alias("_squares")).where(F.col("_squares") > penalty * (1 - 1e-9))

    def search(batches):
        rows, row = _series(batches), None

        def rest_of(key):
            nonlocal row
            while row is not None and row[0] == key:
                yield row[1:]
                row = next(rows, None)

        row, found = next(rows, None), []
        while row is not None:
            key = row[0]
            cuts, level = best_cuts(rest_of(key), penalty)
            after = [cut[1] for cut in cuts[1:]] + [level]
            found += [(key, first[0], first[2], before, then) for (first, before, _), then in zip(cuts, after)]
            if len(found) >= 10_000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    chosen = known.join(varied.select("key"), "key", "left_semi").repartition("key").sortWithinPartitions("key", "position")
    return chosen.mapInArrow(search, "key string, first_position long, changed_at timestamp_ntz, level_before double, level_after double")


def _batch(found: list[tuple]) -> pa.RecordBatch:
    fields = [("key", pa.string()), ("first_position", pa.int64()), ("changed_at", pa.timestamp("us")), ("level_before", pa.float64()), ("level_after", pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*found), fields)], [name for name, _ in fields])
