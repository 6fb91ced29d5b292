"""Find benchmark items, also reworded ones, in a corpus by latent semantics.

Documents are cut into overlapping passages, which are weighted by TF-IDF over
the benchmark's words. A randomised singular value decomposition, computed where
the passages are, gives the space in which passages and items are compared by
cosine. Passages that share a run of words with an item are candidates as well,
whatever their cosine, so no literal copy depends on how the space turns out.
Candidates are then checked word by word: an item is found if most of
its words stand there in order, or fewer of them together with its ending, the
answer.

The benchmark is the query set: it has a size limit, and every worker holds its
words and items. Documents are read once; what is kept of them is which
benchmark word each of their words is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import ASCII_LOWER, WORD_BYTES, mix, prefix_hashes, span_hashes, text_chunks, word_spans
from fleetmart.session import materialize

#: Items in one run, at most; split a larger benchmark.
MAX_ITEMS = 20_000

#: A passage starts at every STRIDE-th word and is twice as long.
STRIDE = 32

#: Weight of a word that all documents have; rarer ones weigh more.
LEAST_WEIGHT = 0.1

#: A passage with so many consecutive words of an item, or all of a shorter
#: one, is a candidate.
RUN_WORDS = 4

RANK = 128

#: Passages multiplied at once, and compared with all items at once.
BLOCK_PASSAGES = 48
COSINE_PASSAGES = 1024

#: Partial sums that one task adds up.
FAN_IN = 64

MIN_COSINE = 0.6

#: Share of an item's words that stand in the text in order, ...
MIN_OVERLAP = 0.7
#: ... or that suffices if the item's last words, the answer, are there as well.
MIN_OVERLAP_WITH_ANSWER = 0.5
ANSWER_WORDS = 5


def text_words(column):
    """Yield (first row, word hashes, rows, number of texts) per chunk."""
    for first, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        if len(data):
            starts, ends, rows = word_spans(WORD_BYTES[data], offsets)
            yield first, span_hashes(prefix_hashes(ASCII_LOWER[data]), starts, ends), rows, n
        else:
            yield first, np.zeros(0, np.uint64), np.zeros(0, np.int64), n


@dataclass
class Benchmark:
    """Items as sequences of terms; a term is a distinct word's number."""

    ids: list[int]
    terms: list[np.ndarray]
    words: np.ndarray

    def encode(self, words: np.ndarray) -> np.ndarray:
        """The terms of words; words that are in no item get the number of terms."""
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        return np.where(self.words[at] == words, at, len(self.words)).astype("<i4") if len(self.words) else np.zeros(len(words), "<i4")


def read_benchmark(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Benchmark:
    """Collect the benchmark; items without an id or without words are left out."""
    table = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null").distinct().orderBy("id", "text").limit(MAX_ITEMS + 1).toArrow()
    if table.num_rows > MAX_ITEMS:
        raise ValueError(f"the benchmark has more than {MAX_ITEMS} items; run it in parts")
    ids, texts = [], []
    for first, words, rows, n in text_words(table["text"]):
        for i, own in enumerate(np.split(words, np.searchsorted(rows, np.arange(1, n)))):
            if len(own):
                ids.append(table["id"][first + i].as_py())
                texts.append(own)
    benchmark = Benchmark(ids, [], np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint64))
    benchmark.terms = [benchmark.encode(t) for t in texts]
    return benchmark


def passages(terms: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF rows of unit length for the passages of texts.

    Returns passage, term and value of the matrix's entries, ordered by
    passage, and the text and first word of each passage.
    """
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    place = np.concatenate([np.arange(len(t)) for t in terms]) if terms else rows
    term = np.concatenate(terms) if terms else rows
    known = term < len(weights)
    rows, part, term = rows[known], place[known] // STRIDE, term[known].astype(np.int64)
    # Each word belongs to the passage that starts in its stretch and the one before.
    rows, part, term = np.tile(rows, 2), np.concatenate([part, part - 1]), np.tile(term, 2)
    inside = part >= 0
    slots = 1 + max((len(t) for t in terms), default=0) // STRIDE
    key, count = np.unique((rows[inside] * slots + part[inside]) * len(weights) + term[inside], return_counts=True)
    which, term = key // max(1, len(weights)), key % max(1, len(weights))
    names, passage = np.unique(which, return_inverse=True)
    value = (1 + np.log(count)) * weights[term]
    value /= np.sqrt(np.bincount(passage, value**2))[passage]
    return passage, term, value, names // slots, names % slots * STRIDE


def run_keys(terms: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive terms."""
    n = max(0, len(terms) - size + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(size):
        keys = mix(keys + terms[i : i + n].astype(np.uint64) + np.uint64(1))
    return keys


def item_runs(terms: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per length of runs, the items' runs in order and the item of each."""
    runs = {}
    for size in range(1, RUN_WORDS + 1):
        own = [(i, np.unique(run_keys(t, size))) for i, t in enumerate(terms) if len(t) == size or len(t) > size == RUN_WORDS]
        if own:
            keys, items = np.concatenate([k for _, k in own]), np.repeat([i for i, _ in own], [len(k) for _, k in own])
            order = np.argsort(keys, kind="stable")
            runs[size] = keys[order], items[order]
    return runs


def shared_runs(texts: list[np.ndarray], runs: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and item of all runs that texts share with items."""
    terms = np.concatenate(texts)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = [np.zeros((2, 0), np.int64)]
    for size, (keys, items) in runs.items():
        own = run_keys(terms, size)
        first = np.searchsorted(keys, own)
        at = np.flatnonzero((keys[np.minimum(first, len(keys) - 1)] == own) & (rows[: len(own)] == rows[size - 1 :]))
        first, n = first[at], np.searchsorted(keys, own[at], "right") - first[at]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found.append(np.stack([np.repeat(at, n), items[np.repeat(first, n) + within]]))
    at, item = np.concatenate(found, axis=1)
    return rows[at], at - starts[rows[at]], item


def dense_blocks(entries: tuple):
    """Yield the passages' matrix as small dense blocks: first passage, terms, values.

    A few dozen passages share so few terms that a block with a column for each of them
    is small, and dense products are much faster than gathering row by row.
    """
    passage, term, value = entries[:3]
    n = int(passage[-1]) + 1 if len(passage) else 0
    bounds = np.searchsorted(passage, np.arange(0, n + BLOCK_PASSAGES, BLOCK_PASSAGES))
    for block, (a, b) in enumerate(zip(bounds, bounds[1:])):
        terms, column = np.unique(term[a:b], return_inverse=True)
        first = block * BLOCK_PASSAGES
        values = np.zeros((min(BLOCK_PASSAGES, n - first), len(terms)), np.float32)
        values[passage[a:b] - first, column] = value[a:b]
        yield first, terms, values


def gram_times(entries: tuple, test: np.ndarray) -> np.ndarray:
    """A^T (A test) for the passages' matrix A."""
    product = np.zeros(test.shape)
    test = test.astype(np.float32)
    for _, terms, values in dense_blocks(entries):
        product[terms] += values.T @ (values @ test[terms])
    return product


def latent_rows(entries: tuple, space: np.ndarray) -> np.ndarray:
    """Each passage's place in the latent space, as a vector of unit length."""
    rows = [values @ space[terms] for _, terms, values in dense_blocks(entries)]
    rows = np.concatenate(rows) if rows else np.zeros((0, space.shape[1]), np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def candidates(latent: np.ndarray, queries: np.ndarray, known: tuple[np.ndarray, np.ndarray]):
    """Yield (passage, query, cosine) for all pairs with enough cosine and all ``known``
    ones, of a bounded number of passages at a time."""
    order = np.argsort(known[0], kind="stable")
    passage, query = known[0][order], known[1][order]
    for first in range(0, len(latent), COSINE_PASSAGES):
        cosine = latent[first : first + COSINE_PASSAGES] @ queries.T
        near = cosine >= MIN_COSINE
        a, b = np.searchsorted(passage, [first, first + COSINE_PASSAGES])
        near[passage[a:b] - first, query[a:b]] = True
        for p, q in zip(*np.nonzero(near)):
            yield first + p, q, float(cosine[p, q])


def latent_space(product: np.ndarray, test: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of A, given A^T A test (Nystrom)."""
    if not product.size:
        return product
    shift = np.sqrt(len(product)) * np.finfo(float).eps * np.linalg.norm(product, 2) + 1e-12
    moved = product + shift * test
    core = test.T @ moved
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max() * 1e-12
    return np.linalg.svd(moved @ vectors[:, kept] / np.sqrt(values[kept]), full_matrices=False)[0]


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in text.tolist():
        match = row & places.get(term, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, cosine, overlap).

    One row per id and item, with the best values found. Null and empty texts
    contain nothing; repeated rows count once; a null id is reported as null.
    """
    spark = docs.sparkSession
    benchmark = read_benchmark(items)
    n_terms = len(benchmark.words)
    shared = spark.sparkContext.broadcast(benchmark)

    def encode(batches):
        for batch in batches:
            for first, words, rows, n in text_words(batch.column(1)):
                own = np.split(shared.value.encode(words), np.searchsorted(rows, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array([t.tobytes() for t in own], pa.binary())], ["doc_id", "terms"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = materialize(chosen.mapInArrow(encode, "doc_id long, terms binary"), "benchmark-terms")

    def read(batches, size=500):
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                own = batch.slice(start, size)
                yield own.column(0), [np.frombuffer(t, "<i4") for t in own.column(1).to_pylist()]

    def document_counts(batches):
        counts = np.zeros(n_terms + 1, np.int64)
        for _, texts in read(batches):
            for terms in texts:
                counts[np.unique(terms)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(counts[:n_terms])], ["term", "n"])

    found = encoded.mapInArrow(document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total, counts = encoded.count(), np.zeros(n_terms)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    weights = np.log((total + 1) / (counts + 1)) + LEAST_WEIGHT
    test = np.linalg.qr(np.random.default_rng(1).standard_normal((n_terms, min(RANK, n_terms))))[0] if n_terms else np.zeros((0, 0))
    basis = spark.sparkContext.broadcast((weights, test.astype(np.float32)))

    def project(batches):
        weights, test = basis.value
        product, seen = np.zeros(test.shape), 0
        for _, texts in read(batches):
            entries = passages(texts, weights)
            product += gram_times(entries, test)
            seen += len(entries[3])
        task = TaskContext.get().partitionId()
        for start in range(0, n_terms, 1000):
            yield pa.RecordBatch.from_arrays([pa.array([start], pa.int64()), pa.array([task], pa.int64()), pa.array([seen], pa.int64()), pa.array([product[start : start + 1000].tobytes()], pa.binary())], ["part", "task", "seen", "product"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_buffer(), np.float64) for p in table["product"])
        return pa.table({"part": table["part"].slice(0, 1), "task": table["task"].slice(0, 1), "seen": pa.array([sum(table["seen"].to_pylist())]), "product": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, task long, seen long, product binary"
    partial, tasks = encoded.mapInArrow(project, schema), encoded.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        partial = partial.withColumn("task", F.pmod("task", F.lit(tasks))).groupBy("part", "task").applyInArrow(add, schema)
    parts = sorted(partial.toArrow().to_pylist(), key=lambda r: r["part"])
    product = np.concatenate([np.frombuffer(r["product"], np.float64) for r in parts]).reshape(test.shape) if parts else np.zeros_like(test)
    # The items weigh as much as all passages, so that rare ones have a place.
    own = passages(benchmark.terms, weights)
    product = product + gram_times(own, test) * max(1, parts[0]["seen"] if parts else 1) / max(1, len(own[3]))
    space = latent_space(product, test).astype(np.float32)
    item, queries = own[3], latent_rows(own, space)
    search = spark.sparkContext.broadcast((space, queries, item, item_runs(benchmark.terms)))

    def match(batches):
        weights, benchmark = basis.value[0], shared.value
        space, queries, item, runs = search.value
        for ids, texts in read(batches):
            entries = passages(texts, weights)
            text, start = entries[3:]
            rows = []
            if len(text) and len(item):
                row, place, shared_item = shared_runs(texts, runs)
                # Passages are in order of text and start, items' passages in order of items.
                width = int(max(start.max(), place.max(initial=0))) + 1
                known = np.searchsorted(text * width + start, row * width + place // STRIDE * STRIDE), np.searchsorted(item, shared_item)
                for p, q, cosine in candidates(latent_rows(entries, space), queries, known):
                    words = benchmark.terms[item[q]]
                    around = texts[text[p]][max(0, start[p] - len(words)) : start[p] + 2 * STRIDE + len(words)]
                    overlap = common_subsequence(words, around) / len(words)
                    answer = words[-ANSWER_WORDS:]
                    if overlap >= MIN_OVERLAP or overlap >= MIN_OVERLAP_WITH_ANSWER and common_subsequence(answer, around) == len(answer):
                        rows.append((ids[int(text[p])].as_py(), benchmark.ids[item[q]], cosine, overlap))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)], ["doc_id", "item_id", "cosine", "overlap"])

    return encoded.mapInArrow(match, "doc_id long, item_id long, cosine double, overlap double").groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain a benchmark item."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
