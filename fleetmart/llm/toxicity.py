"""Score texts for toxicity with a sparse linear model.

The features are single words, neighbouring words, and words with one other word
between them, each hashed to one of a fixed number of buckets. The model is a logistic
regression fitted by FTRL-proximal: every bucket has a learning rate of its own, and
buckets that say too little keep a weight of exactly zero. What is left is a few
kilobytes that every worker holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import ASCII_LOWER, WORD_BYTES, mix, prefix_hashes, span_hashes, text_chunks, word_spans

#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 12_000

BUCKETS = 1 << 20

#: Labelled documents that must share a bucket before it can get a weight.
MIN_ROWS = 3

EPOCHS = 3


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(rows * BUCKETS + buckets), BUCKETS)


def ngram_buckets(column, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a text column's n-grams, in row order; with
    ``wanted`` (a flag per bucket) only those of the wanted buckets."""
    all_rows, all_buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_chunks(column):
        if not len(data):
            continue
        starts, ends, rows = word_spans(WORD_BYTES[data], offsets)
        words = span_hashes(prefix_hashes(ASCII_LOWER[data]), starts, ends)
        chunk_rows, chunk_buckets = [rows], [words]
        for gap in (1, 2):
            same = rows[gap:] == rows[:-gap]
            chunk_rows.append(rows[gap:][same])
            chunk_buckets.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        buckets = (np.concatenate(chunk_buckets) >> np.uint64(44)).astype(np.int64)
        rows = first + np.concatenate(chunk_rows)
        if wanted is not None:
            rows, buckets = rows[wanted[buckets]], buckets[wanted[buckets]]
        rows, buckets = _distinct(rows, buckets)
        all_rows.append(rows)
        all_buckets.append(buckets)
    return np.concatenate(all_rows), np.concatenate(all_buckets)


@dataclass
class ToxicityModel:
    """The buckets with a weight, and the log-odds of a text that has none of them."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        weights = np.zeros(BUCKETS, np.float32)
        weights[self.buckets] = self.weights
        return weights


def fit_ftrl(rows: list[np.ndarray], toxic: np.ndarray, rate: float = 2.0, smoothing: float = 1.0, l1: float = 8.0, l2: float = 1.0, epochs: int = EPOCHS) -> ToxicityModel:
    """FTRL-proximal logistic regression over each row's buckets.

    ``rate`` and ``smoothing`` set the learning rate rate / (smoothing + root of the
    bucket's summed squared gradients); l1 is the evidence a bucket needs for a weight.
    """
    n_toxic, n = float(toxic.sum()), len(toxic)
    prior = float(np.log((n_toxic + 0.5) / (n - n_toxic + 0.5)))
    if n_toxic in (0, n):
        return ToxicityModel(prior, np.zeros(0, np.int64), np.zeros(0, np.float32))
    often = np.bincount(np.concatenate(rows), minlength=BUCKETS) >= MIN_ROWS
    rows = [r[often[r]] for r in rows]
    z, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias, bias_squares = prior, 0.0

    def weights(b):
        reached = z[b]
        strength = (smoothing + np.sqrt(squares[b])) / rate + l2
        return np.where(np.abs(reached) > l1, (np.sign(reached) * l1 - reached) / strength, 0.0)

    for _ in range(epochs):
        for buckets, label in zip(rows, toxic):
            w = weights(buckets)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            before = np.sqrt(squares[buckets])
            squares[buckets] += error * error
            z[buckets] += error - (np.sqrt(squares[buckets]) - before) / rate * w
            bias_squares += error * error
            bias -= rate / (smoothing + np.sqrt(bias_squares)) * error
    used = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(bias, used, weights(used).astype(np.float32))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents, drawn by a hash of their id.

    Labels without an id or a value are skipped; of several for one id, any toxic one
    counts. Without labels, or with labels of one kind, the model knows only their share.
    """
    key = F.col(id_col).cast("long").alias("doc_id")
    known = labels.select(key, (F.col("toxic") == 1).alias("is_toxic")).dropna().groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def featurize(batches):
        for batch in batches:
            rows, buckets = ngram_buckets(batch.column(2))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(buckets.astype(np.int32)))], ["doc_id", "is_toxic", "buckets"])

    # The sample has at most max_rows rows of two small columns.
    chosen = docs.select(key, F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id").select("doc_id", "is_toxic", "text")
    table = chosen.mapInArrow(featurize, "doc_id long, is_toxic boolean, buckets array<int>").toArrow()
    # In a fixed order, as the result depends on it, and one that mixes old and new ids.
    ids = table["doc_id"].to_numpy()
    order = np.lexsort((ids, mix(ids.view(np.uint64))))
    rows = [b for chunk in table["buckets"].chunks for b in np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy()[1:-1])]
    return fit_ftrl([rows[i] for i in order], table["is_toxic"].to_numpy().astype(np.float64)[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's chance of being toxic: (doc_id, score, predicted), where predicted is
    1 from a score of one half. A null or empty text has the score of a text without any
    telling word; repeated rows are scored alike; whole texts count, however long."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most BUCKETS weights

    def score(batches):
        weights = shared.value.table()
        for batch in batches:
            rows, buckets = ngram_buckets(batch.column(1), weights != 0)
            odds = shared.value.bias + np.bincount(rows, weights[buckets], minlength=batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from the labels of four fifths of them.

    A document whose id's checksum is divisible by five is held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(docs, train_on_labels(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
