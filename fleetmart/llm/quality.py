"""Document quality from the text and from where the document was found.

A logistic model on words, symbol runs and repetition gives each document's own
evidence. Hosts and the paths below them add theirs: the share of poor documents
of each host is shrunk towards the share of all documents, and that of each path
towards its host's, with a strength fitted to how much they really differ
(empirical Bayes). A site with few documents thus says little, one with many
speaks for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import ASCII_LOWER, WHITE_SPACE, WORD_BYTES, mix, prefix_hashes, span_hashes, text_chunks, word_spans
from fleetmart.session import materialize

#: Labelled documents the text model is fitted on, at most.
TRAINING_ROWS = 8000

#: Features of the text model: those that tell the two classes apart best.
MODEL_FEATURES = 1000
MIN_FEATURE_ROWS = 5

#: Standard deviations by which a feature's rows must differ from chance.
MIN_SURPRISE = 2.5

#: A document repeats itself if this share of its words equals the word before.
REPETITION_SHARE = 0.1
_REPEATS = np.uint64(1)


def text_features(column) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a text column, in row order.

    Features are hashes of lower-cased words and of runs of symbols, and one
    fixed feature for texts that repeat the same word over and over.
    """
    all_rows, all_features = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, data, offsets in text_chunks(column):
        if not len(data):
            continue
        prefix = prefix_hashes(ASCII_LOWER[data])
        is_word = WORD_BYTES[data]
        starts, ends, rows = word_spans(is_word, offsets)
        words = span_hashes(prefix, starts, ends)
        again = np.bincount(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])], minlength=len(offsets) - 1)
        repeating = np.flatnonzero(again > REPETITION_SHARE * np.maximum(10, np.bincount(rows, minlength=len(offsets) - 1)))
        starts, ends, symbol_rows = word_spans(~is_word & ~WHITE_SPACE[data], offsets)
        symbols = span_hashes(prefix, starts, ends)
        all_rows += [first + rows, first + symbol_rows, first + repeating]
        all_features += [words, symbols, np.full(len(repeating), _REPEATS)]
    rows, features = np.concatenate(all_rows), np.concatenate(all_features)
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    return rows[new], features[new]


@dataclass
class TextModel:
    """Log-odds of a poor document: a bias and one weight per present feature."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def log_odds(self, column) -> np.ndarray:
        rows, features = text_features(column)
        at = np.minimum(np.searchsorted(self.features, features), max(0, len(self.features) - 1))
        known = self.features[at] == features if len(self.features) else np.zeros(len(features), bool)
        return self.bias + np.bincount(rows[known], self.weights[at[known]], minlength=len(column))


def fit_text_model(features: list[np.ndarray], poor: np.ndarray, size: int = MODEL_FEATURES, steps: int = 400) -> TextModel:
    """Logistic regression on the features that separate the classes most clearly.

    Without rows of both classes the model knows only the share of poor rows.
    """
    n, bad = len(poor), float(poor.sum())
    bias = float(np.log((bad + 0.5) / (n - bad + 0.5)))
    if n == 0 or bad in (0, n):
        return TextModel(bias, np.zeros(0, np.uint64), np.zeros(0))
    names, index = np.unique(np.concatenate(features), return_inverse=True)
    rows = np.repeat(np.arange(n), [len(f) for f in features])
    in_bad = np.bincount(index[poor[rows]], minlength=len(names))
    in_all = np.bincount(index, minlength=len(names))
    expected = in_all * bad / n
    surprise = np.abs(in_bad - expected) / np.sqrt(expected * (1 - bad / n) + 1)
    surprise[in_all < min(MIN_FEATURE_ROWS, bad)] = 0
    chosen = np.argsort(-surprise, kind="stable")[:size]
    chosen = np.sort(chosen[surprise[chosen] >= MIN_SURPRISE])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    present = place[index] >= 0
    x = np.zeros((n, len(chosen)), np.float32)
    x[rows[present], place[index[present]]] = 1
    y = poor.astype(np.float32)
    w, speed, b = np.zeros(len(chosen), np.float32), np.zeros(len(chosen), np.float32), bias
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y
        speed = 0.9 * speed - 0.5 * (x.T @ error / n + 1e-4 * w)
        w += speed
        b -= 0.5 * float(error.mean())
    return TextModel(b, names[chosen], w.astype(np.float64))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> TextModel:
    """Fit the text model on at most ``max_rows`` labelled documents.

    A document is poor if its quality is 0 or it is toxic.
    """
    key = F.col(id_col).cast("long").alias("doc_id")
    known = labels.select(key, ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("poor")).where("doc_id is not null")
    sample = known.orderBy(F.xxhash64("doc_id"), "poor").limit(max_rows)

    def featurize(batches):
        for batch in batches:
            rows, features = text_features(batch.column(1))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(features.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["poor", "features"])

    # The sample has at most max_rows rows of two small columns.
    chosen = docs.select(key, F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id").select("poor", "text")
    table = chosen.mapInArrow(featurize, "poor boolean, features array<long>").toArrow()
    return fit_text_model([np.asarray(f.values, np.int64).view(np.uint64) for f in table["features"]], np.array(table["poor"].to_pylist(), bool))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrink_strength(groups: DataFrame, centre: Column) -> float:
    """How many documents a group's prior is worth, by the method of moments."""
    row = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("poor") / F.col("n") - centre) ** 2).alias("between"),
        F.sum(F.col("n") * centre * (1 - centre)).alias("within"), F.count("*").alias("groups"),
    ).first()
    if not row["n"] or not row["within"]:
        return 100.0
    chance = row["within"] / row["n"]
    spread = (row["between"] - row["groups"] * chance) / row["n"]
    return float(min(1e6, max(1.0, chance / spread - 1))) if spread > 0 else 1e6


def assess(docs: DataFrame, model: TextModel, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's chance of being a poor document.

    Columns: doc_id, host, path, text_log_odds, host_rate, path_rate, poor, keep.
    A null or empty text has the model's bias as its evidence; a null host or
    path is a group of its own; repeated rows are assessed alike.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)  # at most MODEL_FEATURES weights

    def score(batches):
        for batch in batches:
            odds = broadcast.value.log_odds(batch.column(3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(odds)], ["doc_id", "host", "path", "text_log_odds"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    scored = materialize(chosen.mapInArrow(score, "doc_id long, host string, path string, text_log_odds double"), "quality-text")
    chance = 1 / (1 + F.exp(-F.col("text_log_odds")))
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("poor")), "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("poor").alias("poor"))
    total = hosts.agg((F.sum("poor") + 0.5) / (F.sum("n") + 1)).first()[0]
    overall = F.lit(total if total is not None else 0.5)
    strength = _shrink_strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("poor") + strength * overall) / (F.col("n") + strength)).alias("host_rate"))
    paths = paths.join(hosts, "host")
    strength = _shrink_strength(paths, F.col("host_rate"))
    rates = materialize(paths.select("host", "path", "host_rate", ((F.col("poor") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate")), "quality-rates")
    odds = F.col("text_log_odds") + _logit(F.col("path_rate")) - _logit(overall)
    return scored.join(rates, ["host", "path"]).withColumn("poor", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "host", "path", "text_log_odds", "host_rate", "path_rate", "poor", (F.col("poor") < 0.5).alias("keep")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess all documents; sources are the hosts and their languages the paths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return assess(docs, model, F.col("source"), F.col("lang"))
