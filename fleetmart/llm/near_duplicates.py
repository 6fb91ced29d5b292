"""Group documents that are copies of each other up to small edits.

Order MinHash: a sketch keeps the few runs of five words with the smallest
hashes, in the order in which they stand in the text, so texts share sketches if
they have the same content in the same order. Runs are labelled with their
occurrence, which makes a repeated run count as often as it stands there.

Texts that share sketches are compared by aligning their runs of words within a
band around the diagonal. A text is first compared with the most typical text of
each of its sketches instead of with all others, so a group of n copies costs
about n comparisons. If that one turns out to be an edited copy itself, those too
far from it are compared with its own nearest text, their original.

That leaves texts which are near copies of another text of the group only. So all
pairs that are still in different groups are then searched by their rarest runs:
two texts can only be near copies if they share one of those (prefix filtering),
and most texts that merely have a long template in common do not.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.hash_filter import build_filter, packed_counts
from fleetmart.llm.textarrays import ASCII_LOWER, WORD_BYTES, mix, prefix_hashes, shingle_hashes, span_hashes, text_chunks, word_spans
from fleetmart.operators.graph import connected_components
from fleetmart.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

SKETCHES = 16

#: Runs of words per sketch.
SKETCH_SIZE = 2

#: A text is compared at once with a partner that is the most typical one of this
#: many of its sketches. The search by rare runs finds what that leaves out.
MIN_SHARED_SKETCHES = 3

#: Texts per part of a rare run's texts; each part is paired in a task of its own.
PART_TEXTS = 5000

#: Parts and size of the filter that preselects the texts to compare.
FILTER_BUCKETS = 64
MAX_FILTER_BYTES = 256_000_000

#: How far aligned runs may lie from the diagonal, as a share of the longer text.
BAND = 0.25


def occurrence_labels(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each key stood before in the same row."""
    order = np.lexsort((keys, rows))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    first = np.flatnonzero(new)
    labels = np.empty(len(keys), np.int64)
    labels[order] = np.arange(len(keys)) - first[np.cumsum(new) - 1]
    return labels


def order_sketches(runs: np.ndarray, rows: np.ndarray, n: int, sketches: int = SKETCHES, size: int = SKETCH_SIZE) -> np.ndarray:
    """Order MinHash sketches, one line per row; ``rows`` is sorted."""
    out = np.zeros((n, sketches), np.uint64)
    if not len(runs):
        return out
    labelled = mix(runs + occurrence_labels(runs, rows).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    lengths = np.diff(np.append(starts, len(rows)))
    present = rows[starts]
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for j in range(sketches):
        h = mix(labelled ^ np.uint64((j + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
        chosen = []
        for _ in range(size):
            least = np.minimum.reduceat(h, starts)
            at = np.flatnonzero(h == np.repeat(least, lengths))
            at = at[np.searchsorted(at, starts)]
            chosen.append(at)
            h[at] = top
        sketch = np.zeros(len(present), np.uint64)
        for at in np.sort(np.stack(chosen), axis=0):
            sketch = mix(sketch * np.uint64(0xD6E8FEB86659FD93) + runs[at])
        out[present, j] = sketch
    return out


def hashed_runs(column):
    """Yield (first row, texts' hashes, which are empty, runs, runs' rows) per chunk.

    A text's hash is that of all its words. Texts of fewer than five words are
    one run; those without words are empty and have none.
    """
    for first, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        if len(data):
            starts, ends, rows = word_spans(WORD_BYTES[data], offsets)
            words = span_hashes(prefix_hashes(ASCII_LOWER[data]), starts, ends)
        else:
            words, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        counts = np.bincount(rows, minlength=n)
        edges = np.concatenate([[0], np.cumsum(counts)])
        runs, begin = shingle_hashes(words, rows, SHINGLE_WORDS)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole = np.array([shingle_hashes(words[edges[i] : edges[i + 1]], rows[edges[i] : edges[i + 1]], int(counts[i]))[0][0] for i in short], np.uint64)
        run_rows = np.concatenate([rows[begin], short])
        order = np.argsort(run_rows, kind="stable")
        place = np.arange(len(words)) - edges[rows]
        placed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)))])
        yield first, mix(placed[edges[1:]] - placed[edges[:-1]]), counts == 0, np.concatenate([runs, whole])[order], run_rows[order]


def text_sketches(docs: DataFrame) -> DataFrame:
    """Per (doc_id, text) row: a hash of all its words and its sketches.

    Texts without words have neither.
    """

    def sketch(batches):
        for batch in batches:
            for first, content, empty, runs, run_rows in hashed_runs(batch.column(1)):
                sketches = order_sketches(runs, run_rows, len(content)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(content)), pa.array(content.view(np.int64), mask=empty),
                    pa.array([None if e else s for e, s in zip(empty, sketches)], pa.list_(pa.int64())),
                ], ["doc_id", "content", "sketches"])

    return docs.mapInArrow(sketch, "doc_id long, content long, sketches array<long>")


def banded_similarity(a: np.ndarray, b: np.ndarray, band: float = BAND) -> float:
    """Shared runs of the best alignment within the band, over all different runs.

    The k-th occurrence of a run can only match the k-th occurrence. Below
    ``SIMILARITY`` the result may be too high, but stays below it.
    """
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return min(len(a), len(b)) / max(len(a), len(b))
    # Most pairs that fail have too few runs in common in any order, which is quick to see.
    ordered = np.sort(a)
    common = min(len(a), int(np.count_nonzero(ordered[np.minimum(np.searchsorted(ordered, b), len(a) - 1)] == b)))
    if common / (len(a) + len(b) - common) < SIMILARITY:
        return common / (len(a) + len(b) - common)
    zero = np.zeros(1, np.int64)
    keys_a, keys_b = (x.astype(np.int64) << 24 | np.minimum(occurrence_labels(x, np.repeat(zero, len(x))), (1 << 24) - 1) for x in (a, b))
    _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= max(10, band * max(len(a), len(b)))
    aligned = at_b[near][np.argsort(at_a[near], kind="stable")]
    shared = len(aligned)
    if shared > 1 and (np.diff(aligned) < 0).any():
        tails: list[int] = []
        for place in aligned.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        shared = len(tails)
    return shared / (len(a) + len(b) - shared)


def typical_partners(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (content, partner) to compare first, and all texts that share a sketch.

    Each sketch's partner is its text whose sketches are shared most, so that
    an original is preferred to its copies. At a similarity of 0.8, two texts
    share 10 of 16 sketches on average, and none once in ten million pairs.
    """
    posts = materialize(texts.select("content", F.posexplode("sketches").alias("number", "sketch")), "sketches")
    sizes = materialize(posts.groupBy("number", "sketch").agg(F.count("*").alias("n")).where("n > 1"), "sketches")
    shared = materialize(posts.join(sizes, ["number", "sketch"]), "sketches")
    weight = materialize(shared.groupBy("content").agg(F.sum(F.log2("n")).alias("weight")), "sketches")
    weighted = materialize(shared.join(weight, "content"), "sketches")
    typical = materialize(weighted.groupBy("number", "sketch").agg(F.max(F.struct("weight", "content")).alias("top")), "sketches")
    pairs = weighted.join(typical, ["number", "sketch"]).select("content", F.col("top.content").alias("partner")).where("content != partner")
    return materialize(pairs.groupBy("content", "partner").agg(F.count("*").alias("shared")), "sketches"), weight.select("content")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Each pair's aligned similarity, as (src, dst, similarity)."""

    def align(batches):
        for batch in batches:
            runs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            alike = pa.array([banded_similarity(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")) for a, b in runs], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), alike], ["src", "dst", "similarity"])

    one = texts.select("content", F.col("runs").alias("a"))
    other = texts.select(F.col("content").alias("partner"), F.col("runs").alias("b"))
    both = pairs.join(one, "content").join(other, "partner").select("content", "partner", "a", "b")
    return both.mapInArrow(align, "src long, dst long, similarity double")


def central_partners(compared: DataFrame) -> DataFrame:
    """Pairs (content, partner) that may still be near copies though the first partner was not.

    If a text's partner is itself an edited copy, the partner's nearest text is their
    original: it lacks the partner's edits and has none of its own. So texts that
    missed the partner are compared with that one. Distances (1 - similarity) obey
    the triangle inequality, which rules out most of them unread.
    """
    near = compared.where(F.col("similarity") >= SIMILARITY)
    nearest = materialize(near.groupBy("dst").agg(F.max(F.struct("similarity", "src")).alias("centre")), "near-duplicates")
    missed = compared.where(F.col("similarity") < SIMILARITY).join(nearest, "dst")
    reachable = F.col("similarity") + 1 - F.col("centre.similarity") >= SIMILARITY
    return missed.where(reachable).select(F.col("src").alias("content"), F.col("centre.src").alias("partner")).where("content != partner").distinct()


def labelled_runs(column):
    """Yield (first row, runs labelled with their occurrence, runs' rows, texts' sizes) per chunk of packed runs."""
    for first, data, offsets in text_chunks(column):
        sizes = np.diff(offsets) // 4
        rows = np.repeat(np.arange(len(sizes)), sizes)
        runs = np.frombuffer(data.tobytes(), "<u4").astype(np.uint64)
        yield first, mix(runs << np.uint64(24) | occurrence_labels(runs, rows).astype(np.uint64)), rows, sizes


def rare_runs(texts: DataFrame) -> DataFrame:
    """Each text's rarest runs that others have too: (run, content, size, place).

    Runs are ordered by how many texts have them, roughly, and then by hash.
    ``place`` is the number of the text's runs before this one. If a near copy
    lacked all runs up to the last one listed, it would lack too many.
    """

    def pack(batches):
        for batch in batches:
            for _, runs, _, _ in labelled_runs(batch.column(0)):
                yield packed_counts(runs, FILTER_BUCKETS)

    repeated = texts.sparkSession.sparkContext.broadcast(build_filter(texts.select("runs"), pack, FILTER_BUCKETS, 2, MAX_FILTER_BYTES))

    def choose(batches):
        for batch in batches:
            contents = batch.column(0).to_numpy()
            for first, runs, rows, sizes in labelled_runs(batch.column(1)):
                digits = repeated.value.digits(runs)
                order = np.lexsort((runs, digits, rows))
                place = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kept = ((sizes[rows] - place) / sizes[rows] >= SIMILARITY) & (digits[order] > 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs[order][kept].view(np.int64)), pa.array(contents[first + rows[kept]]),
                    pa.array(sizes[rows[kept]].astype(np.int32)), pa.array(place[kept].astype(np.int32)),
                ], ["run", "content", "size", "place"])

    return texts.select("content", "runs").mapInArrow(choose, "run long, content long, size int, place int")


def separate_partners(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (content, partner) of different groups that may be near copies.

    ``groups`` holds (content, component). Texts of a run's largest group are
    not paired with each other, so a large group costs its size times the
    number of texts outside it.
    """
    posts = materialize(rare_runs(texts).join(groups, "content"), "rare-runs")
    counts = posts.groupBy("run", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("run").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    mixed = materialize(largest.where("groups > 1").select("run", F.col("top.component").alias("top"), F.ceil(F.col("n") / PART_TEXTS).cast("int").alias("parts")), "rare-runs")
    found = materialize(posts.join(mixed, "run"), "rare-runs")
    one = found.where("component != top").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    other = found.select("run", F.pmod("content", "parts").cast("int").alias("part"), *(F.col(c).alias(f"other_{c}") for c in ("content", "component", "size", "place")))
    # What both can still share from this run on.
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    pairs = one.join(other, ["run", "part"]).where(
        (F.col("component") != F.col("other_component"))
        & ((F.col("other_component") == F.col("top")) | (F.col("content") < F.col("other_content")))
        & (most / (F.col("size") + F.col("other_size") - most) >= SIMILARITY)
    )
    return pairs.select(F.least("content", "other_content").alias("content"), F.greatest("content", "other_content").alias("partner")).distinct()


def runs_of(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """The runs of words of the texts whose hash is among ``contents``, once each.

    Texts are read again, as the runs of all of them take more room than the
    texts. ``runs`` packs 32-bit hashes. A bounded Bloom filter drops most other
    texts where they are, and each task passes on equal texts once, so that
    few runs are moved for the exact join.
    """

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                yield packed_counts(batch.column(0).to_numpy().view(np.uint64), FILTER_BUCKETS)

    known = texts.sparkSession.sparkContext.broadcast(build_filter(contents.select("content"), pack, FILTER_BUCKETS, 1, MAX_FILTER_BYTES, frequencies=False))

    def keep(batches):
        sent = set()
        for batch in batches:
            for _, content, empty, runs, run_rows in hashed_runs(batch.column(0)):
                bounds, packed = np.searchsorted(run_rows, np.arange(len(content) + 1)), runs.astype("<u4")
                names, rows = [], []
                for i in np.flatnonzero(~empty & (known.value.counts(content) > 0)).tolist():
                    name = int(content[i])
                    if name not in sent:
                        sent.add(name)
                        names.append(name)
                        rows.append(packed[bounds[i] : bounds[i + 1]].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(rows, pa.binary())], ["content", "runs"])

    return texts.mapInArrow(keep, "content long, runs binary").join(contents, "content", "left_semi").dropDuplicates(["content"])


def joined_groups(groups: DataFrame, compared: DataFrame) -> DataFrame:
    """The groups (content, component) after joining those that near copies connect."""
    near = compared.where(F.col("similarity") >= SIMILARITY)
    sides = (groups.select(F.col("content").alias(c), F.col("component").alias(f"{c}_group")) for c in ("src", "dst"))
    links = materialize(near.join(next(sides), "src").join(next(sides), "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct(), "near-duplicates")
    if links.isEmpty():
        return groups
    joined = connected_components(links.select(F.col("src").alias("v")).union(links.select("dst")), links)
    moved = groups.join(materialize(joined.select(F.col("v").alias("component"), F.col("component").alias("joined")), "near-duplicates"), "component", "left")
    return materialize(moved.select("content", F.coalesce("joined", "component").alias("component")), "near-duplicates")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group: (doc_id, group_id, group_rows, is_first).

    Texts are near copies if at least 0.8 of their different runs of five words
    (lower-cased, without punctuation) align; groups are what such pairs
    connect. ``group_id`` is the smallest id in the group, and ``is_first``
    marks one row with it. Null texts and texts without words are groups of
    their own (with a null id: group_id null).
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(text_sketches(chosen).withColumn("row", F.monotonically_increasing_id()), "near-duplicates")
    filled = rows.where("content is not null")
    # One row stands for all texts with the same words.
    leads = materialize(filled.groupBy("content").agg(F.min("row").alias("row")), "near-duplicates")
    texts = filled.select("content", "row", "sketches").join(leads, ["content", "row"], "left_semi")
    pairs, nodes = typical_partners(texts)
    pairs = pairs.where(F.col("shared") >= MIN_SHARED_SKETCHES)
    compared = materialize(runs_of(chosen.select("text"), nodes), "near-duplicates")
    first = materialize(compare(pairs.select("content", "partner"), compared), "near-duplicates")
    second = materialize(compare(materialize(central_partners(first), "near-duplicates"), compared), "near-duplicates")
    linked = joined_groups(nodes.withColumn("component", F.col("content")), first.union(second))
    rest = materialize(compare(materialize(separate_partners(compared, linked), "near-duplicates"), compared), "near-duplicates")
    linked = joined_groups(linked, rest)
    keyed = materialize(
        filled.select("row", "doc_id", "content").join(linked, "content", "left").select("row", "doc_id", F.coalesce("component", "content").alias("component")), "near-duplicates"
    )
    totals = materialize(keyed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.count("*").alias("group_rows")), "near-duplicates")
    grouped = keyed.join(totals, "component").select("doc_id", F.col("first.doc_id").alias("group_id"), "group_rows", (F.col("row") == F.col("first.row")).alias("is_first"))
    alone = rows.where("content is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_rows"), F.lit(True).alias("is_first"))
    return grouped.unionByName(alone)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
