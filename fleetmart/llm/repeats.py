"""Remove text that repeats an earlier document, found with suffix arrays.

Two documents that share 50 bytes also share the place within them where the
24-byte string with the smallest hash stands (their anchor). So documents are
compared through their anchors:

1. All anchors are counted, and those of two documents or more go into a
   bounded Bloom filter. A false positive costs a comparison, nothing else.
2. The text around each such anchor is sent to the bucket of its anchor. Equal
   surroundings within one batch are sent once, for the earliest document, so a
   passage that a third of all documents share stays a few rows per batch.
3. Each bucket sorts the surroundings into an enhanced suffix array. One scan
   with a stack yields the intervals of suffixes with a common prefix of 50
   bytes or more; those whose occurrences continue differently to the left are
   the maximal repeats. Every occurrence but the earliest document's goes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.llm.hash_filter import HashFilter, build_filter, packed_counts
from fleetmart.llm.textarrays import mix, prefix_hashes, span_hashes, text_chunks
from fleetmart.session import materialize

#: Shortest repeat, in bytes.
REPEAT_BYTES = 50

#: Length of an anchor's own string.
ANCHOR_BYTES = 24

#: Longest surroundings of an anchor: all 50-byte strings that contain it.
CONTEXT_BYTES = 2 * REPEAT_BYTES - ANCHOR_BYTES

BUCKET_TEXT_BYTES = 4_000_000
MAX_FILTER_BYTES = 256_000_000


@dataclass
class Anchors:
    """Runs of 50-byte strings with one anchor: strings start at begin .. end - 50."""

    seed: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def where(self, kept: np.ndarray) -> Anchors:
        return Anchors(self.seed[kept], self.begin[kept], self.end[kept], self.row[kept])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """The anchors of all 50-byte strings within each text."""
    window = REPEAT_BYTES - ANCHOR_BYTES + 1
    if len(data) < REPEAT_BYTES:
        none = np.zeros(0, np.int64)
        return Anchors(none.astype(np.uint64), none, none, none)
    data = np.ascontiguousarray(data)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    h = eight[:-16] * np.uint64(0x9E3779B97F4A7C15) + eight[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + eight[16:] * np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    # The leftmost smallest hash of each window, by doubling.
    least, at, size = h, np.arange(len(h), dtype=np.int32), 1
    while size < window:
        step = min(size, window - size)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        size += step
    # The string at i lies within one text if no text starts inside it.
    inside = np.ones(len(at), bool)
    for cut in offsets[1:-1]:
        inside[max(0, cut - REPEAT_BYTES + 1) : cut] = False
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(new & inside)
    breaks = np.append(np.flatnonzero(new | ~inside), len(at))
    end = breaks[np.searchsorted(breaks, begin, "right")] - 1 + REPEAT_BYTES
    return Anchors(mix(h[at[begin]]), begin, end, np.searchsorted(offsets, begin, "right") - 1)


def lcp_intervals(lcp: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the common-prefix interval tree with prefixes of ``least`` or more.

    lcp[i] is the common prefix of sorted suffixes i and i + 1. Returns each
    interval's first and last suffix and its prefix length.
    """
    deep = np.concatenate([[False], lcp >= least, [False]])
    first, last = np.flatnonzero(deep[1:] & ~deep[:-1]), np.flatnonzero(~deep[1:] & deep[:-1])
    if not len(first):
        return first, last, lcp[:0]
    runs = np.stack([first, last], 1).ravel()
    padded = np.append(lcp, 0)
    low, high = np.minimum.reduceat(padded, runs)[::2], np.maximum.reduceat(padded, runs)[::2]
    flat = low == high  # one node without children needs no scan
    nodes = []
    for a, b in zip(first[~flat].tolist(), last[~flat].tolist()):
        stack = []
        for i, depth in enumerate([*lcp[a:b].tolist(), 0], a):
            begin = i
            while stack and stack[-1][1] > depth:
                begin, length = stack.pop()
                nodes.append((begin, i, length))
            if depth and (not stack or stack[-1][1] < depth):
                stack.append((begin, depth))
    tree = np.array(nodes, np.int64).reshape(-1, 3)
    return tuple(np.concatenate([x[flat], y]) for x, y in zip((first, last, low), tree.T))


def maximal_repeats(texts: np.ndarray, sizes: np.ndarray, least: int = REPEAT_BYTES):
    """All maximal repeats of ``least`` bytes or more among short texts.

    ``texts`` has a text per row, padded with zeros that it doesn't contain
    itself. Returns the repeats' first and last place in the suffix array and
    their lengths, then text and position of each suffix in the array.
    """
    width = texts.shape[1]
    counts = sizes - least + 1
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.zeros((len(texts), 2 * width), np.uint8)
    padded[:, :width] = texts
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[text, place]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, text, place = suffixes[order], text[order], place[order]
    differ = (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)
    lcp = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    first, last, length = lcp_intervals(lcp, least)
    # Left extension: what stands before a text is unknown and differs from all.
    before = np.where(place > 0, texts[text, place - 1], 0)
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 0))])
    diverse = changes[last] > changes[first]
    return first[diverse], last[diverse], length[diverse], text, place


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def covered_runs(size: int, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of places below ``size`` that some [begin, end) covers."""
    depth = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)) > 0
    edges = np.diff(np.concatenate([[False], depth]).astype(np.int8), append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def later_spans(contexts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each context repeats of an earlier document: (context, begin, end)."""
    width = contexts.shape[1]
    keys = contexts.view(f"S{width}").ravel()
    order = np.lexsort((docs, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    lead = order[new]
    whole = docs > docs[lead][group]
    first, last, length, text, place = maximal_repeats(contexts[lead], sizes[lead])
    doc = docs[lead][text]
    if not len(first):
        which = np.flatnonzero(whole)
        return which, np.zeros(len(which), np.int64), sizes[which]
    earliest = np.minimum.reduceat(np.append(doc, 0), np.stack([first, last + 1], 1).ravel())[::2]
    spread = last - first + 1
    suffix = _ranges(first, spread)
    later = doc[suffix] > np.repeat(earliest, spread)
    suffix, length = suffix[later], np.repeat(length, spread)[later]
    at = text[suffix] * (width + 1) + place[suffix]
    begin, end = covered_runs(len(lead) * (width + 1), at, at + length)
    owner = begin // (width + 1)
    # Each run belongs to all contexts of its group that aren't whole repeats.
    counts = np.bincount(owner, minlength=len(lead))
    firsts = np.cumsum(counts) - counts
    part = np.flatnonzero(~whole)
    runs = _ranges(firsts[group[part]], counts[group[part]])
    which = np.repeat(part, counts[group[part]])
    full = np.flatnonzero(whole)
    return np.concatenate([full, which]), np.concatenate([np.zeros(len(full), np.int64), begin[runs] % (width + 1)]), np.concatenate([sizes[full], (end[runs] - 1) % (width + 1) + 1])


_SENT = pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("contexts", pa.binary())])
_SENT_COLUMNS = "bucket int, doc_id long, begin long, end long, docs binary, starts binary, contexts binary"


def _context_rows(batch: pa.RecordBatch, repeated: HashFilter, buckets: int) -> list[tuple]:
    """What one batch sends to the buckets, and the repeats it settles itself.

    The latter are rows (None, doc_id, begin, end), the former have a bucket and
    the packed ids, positions and bytes of all its contexts.
    """
    import zstandard

    ids = batch.column(0).to_numpy()
    parts = []
    for first, data, offsets in text_chunks(batch.column(1)):
        found = find_anchors(data, offsets)
        found = found.where(repeated.counts(found.seed) > 0)
        if len(found.seed):
            sizes = found.end - found.begin
            text = np.zeros((len(sizes), CONTEXT_BYTES), np.uint8)
            flat = _ranges(found.begin, sizes)
            text[np.repeat(np.arange(len(sizes)), sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)] = data[flat] + 1  # UTF-8 has no byte 255
            parts.append((found.seed, span_hashes(prefix_hashes(data), found.begin, found.end), ids[first + found.row], found.begin - offsets[found.row], sizes, text))
    if not parts:
        return []
    seed, whole, doc, start, size, text = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((doc, whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order][1:] != whole[order][:-1]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = doc[order][new][np.cumsum(new) - 1]
    rows = []
    later = np.flatnonzero(doc > earliest)
    later = later[np.argsort(doc[later], kind="stable")]
    for own in np.split(later, np.flatnonzero(np.diff(doc[later])) + 1):
        if len(own):
            low = start[own].min()
            begin, end = covered_runs(int((start[own] + size[own]).max() - low), start[own] - low, start[own] + size[own] - low)
            rows += [(None, int(doc[own[0]]), a, b, None, None, None) for a, b in zip((begin + low).tolist(), (end + low).tolist())]
    kept = np.flatnonzero(doc == earliest)
    bucket = (seed[kept] % np.uint64(buckets)).astype(np.int64)
    kept, bucket = kept[np.argsort(bucket, kind="stable")], np.sort(bucket)
    pack = zstandard.ZstdCompressor(level=1).compress
    for own, b in zip(np.split(kept, np.flatnonzero(np.diff(bucket)) + 1), np.unique(bucket)):
        filled = text[own]
        rows.append((int(b), None, None, None, doc[own].astype("<i8").tobytes(), start[own].astype("<i8").tobytes(), pack(size[own].astype(np.uint8).tobytes() + filled[filled > 0].tobytes())))
    return rows


def _settle(table: pa.Table) -> pa.Table:
    """Compare the contexts of one bucket; returns spans per document."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    docs, starts = (np.frombuffer(b"".join(table[c].to_pylist()), "<i8") for c in ("docs", "starts"))
    sizes, texts = [], []
    for n, packed in zip((len(d) // 8 for d in table["docs"].to_pylist()), table["contexts"].to_pylist()):
        raw = np.frombuffer(unpack(packed), np.uint8)
        sizes.append(raw[:n])
        texts.append(raw[n:])
    sizes = np.concatenate(sizes).astype(np.int64)
    contexts = np.zeros((len(sizes), CONTEXT_BYTES), np.uint8)
    contexts[np.repeat(np.arange(len(sizes)), sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)] = np.concatenate(texts)
    which, begin, end = later_spans(contexts, sizes, docs)
    return pa.table({"doc_id": docs[which], "begin": starts[which] + begin, "end": starts[which] + end})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of (doc_id, text) rows that repeat a document with a smaller id.

    Columns: doc_id, begin and end (in bytes). Spans may overlap.
    """
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = max(16, math.ceil(text_bytes / BUCKET_TEXT_BYTES))

    def seeds(batches):
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), [np.zeros(0, np.uint64)]
            for first, data, offsets in text_chunks(batch.column(1)):
                anchors = find_anchors(data, offsets)
                doc = ids[first + anchors.row]
                order = np.lexsort((doc, anchors.seed))
                seed, doc = anchors.seed[order], doc[order]
                new = np.ones(len(seed), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])
                found.append(seed[new])
            if sum(map(len, found)):
                yield packed_counts(np.concatenate(found), n)

    shared = docs.sparkSession.sparkContext.broadcast(build_filter(docs, seeds, n, 2, MAX_FILTER_BYTES, frequencies=False))

    def contexts(batches):
        for batch in batches:
            rows = _context_rows(batch, shared.value, n)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SENT)], schema=_SENT)

    sent = materialize(docs.mapInArrow(contexts, _SENT_COLUMNS), "repeat-contexts")
    packed = sent.where("bucket is not null").select("bucket", "docs", "starts", "contexts")
    settled = packed.groupBy("bucket").applyInArrow(_settle, "doc_id long, begin long, end long")
    return sent.where("bucket is null").select("doc_id", "begin", "end").unionByName(settled)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text what repeats a document with a smaller id.

    A byte goes if it lies within 50 bytes that also stand in such a document.
    Columns: doc_id, kept (the remaining bytes), n_bytes, n_removed, begins and
    ends of the removed runs, and rest, a struct of all other columns. A null text is empty. Rows with a null id are
    returned whole. Equal rows lose the same bytes and never each other's;
    different texts under one id lose the bytes at the places where any of them
    repeats another document.
    """
    others = [docs[name] for name in docs.columns if name not in (id_col, text_col)]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), rest.alias("rest"))
    spans = repeated_spans(chosen.where("doc_id is not null and text is not null").select("doc_id", "text"))
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches):
        names = ["doc_id", "kept", "n_bytes", "n_removed", "begins", "ends", "rest"]
        for batch in batches:
            texts, found = batch.column(1).cast(pa.binary()), batch.column(2)
            counts = np.asarray(pc.fill_null(pc.list_value_length(found), 0), np.int64)
            last = np.cumsum(counts)
            begins, ends = (np.asarray(f, np.int64) for f in found.flatten().flatten())
            rows = []
            for doc, text, a, b in zip(batch.column(0).to_pylist(), texts.to_pylist(), last - counts, last):
                text = text or b""
                if a == b:
                    rows.append((doc, text, len(text), 0, [], []))
                    continue
                begin, end = covered_runs(len(text), *(np.minimum(x[a:b], len(text)) for x in (begins, ends)))
                edges = [0, *np.stack([begin, end], 1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, kept, len(text), len(text) - len(kept), begin.tolist(), end.tolist()))
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)] + [batch.column(3)], names)

    joined = chosen.join(per_doc, "doc_id", "left").select("doc_id", "text", "spans", "rest")
    fields = T.StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, begins array<long>, ends array<long>")
    return joined.mapInArrow(cut, fields.add("rest", joined.schema["rest"].dataType))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents, as lengths and digests."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
