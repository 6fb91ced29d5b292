"""Counts of hashed keys in a log-frequency Bloom filter.

A key whose count has q binary digits is entered q times, as (key, 1) to
(key, q). Probing (key, 1), (key, 2), ... until a probe fails gives the count
back to within a factor of two.

Keys are counted in buckets by hash, and each bucket's task builds its own
region of the filter, so neither the keys nor their counts ever meet in one
place. Either the finished bits do, and their size is bounded, or keys are sent
to their region and answered there, and its size follows its keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.llm.textarrays import mix
from fleetmart.session import materialize

PROBES = 7
BITS_PER_ENTRY = 12
_KEY_BITS = np.uint64((1 << 40) - 1)
_STEP = 0x9E3779B97F4A7C15


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys >> np.uint64(40)) % np.uint64(n)


def _digits(counts: np.ndarray) -> np.ndarray:
    """Binary digits of positive counts."""
    return np.frexp(counts.astype(np.float64))[1]


def _positions(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    """Bits of (key, level) within the key's region, one row per probe."""
    h = mix(keys + np.uint64(level * _STEP & 0xFFFFFFFFFFFFFFFF))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % sizes for i in range(PROBES)])


def estimate(digits: np.ndarray) -> np.ndarray:
    """The middle of the counts that have so many binary digits."""
    digits = digits.astype(np.float64)
    return np.where(digits > 0, (np.exp2(digits - 1) + np.exp2(digits) - 1) / 2, 0)


def build_region(keys: np.ndarray, counts: np.ndarray, max_bytes: float = math.inf) -> bytes:
    """The Bloom filter region of one bucket's keys (40 bits each)."""
    digits = _digits(counts)
    size = min(max_bytes, max(8, math.ceil(int(digits.sum()) * BITS_PER_ENTRY / 8)))
    bits = np.zeros(size * 8, bool)
    for level in range(1, int(digits.max(initial=0)) + 1):
        bits[_positions(keys[digits >= level], level, np.uint64(size * 8)).ravel()] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class HashFilter:
    """All regions in a row; region i takes up bytes starts[i] to starts[i + 1]."""

    data: np.ndarray
    starts: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts of keys, 0 for those never entered."""
        return estimate(self.digits(keys))

    def digits(self, keys: np.ndarray) -> np.ndarray:
        """Binary digits of the keys' counts."""
        buckets = _buckets(keys, len(self.starts) - 1)
        begin = self.starts[buckets]
        sizes = ((self.starts[buckets + np.uint64(1)] - begin) * 8).astype(np.uint64)
        keys, begin = keys & _KEY_BITS, begin.astype(np.uint64) * np.uint64(8)
        digits, alive, level = np.zeros(len(keys), np.int64), np.flatnonzero(sizes), 0
        while len(alive):
            level += 1
            at = _positions(keys[alive], level, sizes[alive])
            at += begin[alive]
            found = ((self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
            alive = alive[found]
            digits[alive] = level
        return digits


_PACKED = "bucket int, once binary, often binary, counts binary"


def packed_counts(keys: np.ndarray, n: int) -> pa.RecordBatch:
    """Distinct keys with their counts, as one row of packed arrays for each of n buckets.

    A key keeps its lower 40 bits; five bytes each, as most occur only once.
    """
    keys, counts = np.unique(keys, return_counts=True)
    counts = counts.astype(np.uint32)
    order = np.lexsort((keys, counts > 1, _buckets(keys, n)))
    keys, counts = keys[order], counts[order]
    buckets = _buckets(keys, n).astype(np.int64)
    five = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    bounds = np.searchsorted(buckets * 2 + (counts > 1), np.arange(2 * n + 1))
    rows = [(b, five[bounds[2 * b] : bounds[2 * b + 1]].tobytes(), five[bounds[2 * b + 1] : bounds[2 * b + 2]].tobytes(), counts[bounds[2 * b + 1] : bounds[2 * b + 2]].tobytes()) for b in np.unique(buckets)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "once", "often", "counts"])


def _unpack(parts: list[bytes]) -> np.ndarray:
    five = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(five), 8), np.uint8)
    wide[:, :5] = five
    return wide.view("<u8").ravel()


def by_bucket(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys' order by bucket, and where each of the n buckets starts and ends in it."""
    buckets = _buckets(keys, n).astype(np.int64)
    return np.argsort(buckets, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=n))])


def pack_keys(keys: np.ndarray) -> bytes:
    """The lower 40 bits of keys, which tell them apart within a bucket."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def answer_region(packed: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Enter one bucket's keys into a region of their own, then look all of them up.

    ``packed`` holds lists of keys from ``pack_keys``, ``counts`` how often each
    was seen where its list comes from, also 0. Returns the binary digits of
    each key's count in all lists together.
    """
    keys, index = np.unique(_unpack(packed), return_inverse=True)
    totals = np.bincount(index, counts, minlength=len(keys))
    entered = totals > 0
    bits = np.frombuffer(build_region(keys[entered], totals[entered]), np.uint8)
    return HashFilter(bits, np.array([0, len(bits)])).digits(keys).astype(np.uint8)[index]


def build_filter(rows: DataFrame, pack, n: int, min_count: int, max_bytes: int, frequencies: bool = True) -> HashFilter:
    """Enter all keys that occur ``min_count`` times or more.

    ``pack`` turns the Arrow batches of ``rows`` into ``packed_counts`` for n
    buckets. Without ``frequencies`` the filter only tells whether a key is in.
    """

    def region(table: pa.Table) -> pa.Table:
        once, often = (_unpack(table[c].to_pylist()) for c in ("once", "often"))
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        keys, index = np.unique(np.concatenate([once, often]), return_inverse=True)
        counts = np.bincount(index, np.concatenate([np.ones(len(once)), counts]), minlength=len(keys))
        kept = counts >= min_count
        bits = build_region(keys[kept], counts[kept] if frequencies else np.ones(kept.sum()), max(8, max_bytes // n))
        return pa.table({"bucket": table["bucket"].slice(0, 1), "bits": pa.array([bits], pa.binary())})

    built = rows.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(region, "bucket int, bits binary")
    # The regions together never exceed max_bytes (or 8 bytes each).
    found = materialize(built, "hash-filter").toArrow()
    regions = dict(zip(found["bucket"].to_pylist(), found["bits"].to_pylist()))
    parts = [regions.get(b, b"") for b in range(n)]
    return HashFilter(np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64))
