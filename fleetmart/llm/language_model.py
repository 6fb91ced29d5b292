"""Score texts with a word-pair model kept in a log-frequency Bloom filter.

The filter stores no words, only how many binary digits each n-gram's count has
(see ``hash_filter``). It grows with the number of n-grams and is never in one
place: texts are cut into parts, each part sends its distinct n-grams to the
regions they belong to, and every region answers with their counts. So the bits
per n-gram stay the same however large the corpus is. Exact word counts, for the
simpler base model, come from a table of the most frequent words that every
worker holds, and from a join for all other words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import ASCII_LOWER, WHITE_SPACE, mix, prefix_hashes, span_hashes, text_chunks, word_spans
from fleetmart.llm.hash_filter import answer_region, by_bucket, estimate, pack_keys
from fleetmart.session import materialize

#: Added to every word's count, also to that of one unseen word.
ADDED = 0.1

#: Weight of the word-pair estimate; the rest goes to the single word's.
PAIR_WEIGHT = 0.1

#: Words whose exact counts every worker holds; the others are joined.
FREQUENT_WORDS = 500_000

#: Tokens of a part, about; a longer text is one part.
PART_TOKENS = 1_000_000

#: Tokens for each region of the filter, on average.
REGION_TOKENS = 1_200_000

_END, _START = np.uint64(0xE0D5), np.uint64(0x57A7)


def text_tokens(column):
    """Yield (first row, tokens, rows) per chunk: each text's words, then one end."""
    for first, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        if len(data):
            starts, ends, rows = word_spans(~WHITE_SPACE[data], offsets)
            words = span_hashes(prefix_hashes(ASCII_LOWER[data]), starts, ends)
        else:
            words, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        tokens = np.full(len(words) + n, _END)
        tokens[np.arange(len(words)) + rows] = words
        yield first, tokens, np.repeat(np.arange(n), np.bincount(rows, minlength=n) + 1)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first all lowest bytes, so that the high ones compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def text_parts(rows: DataFrame) -> DataFrame:
    """Cut (doc_id, held_out, text) rows into parts of many texts.

    ``words`` are a part's distinct tokens as 64-bit hashes, ``tokens`` the
    number of each token among them, ``lengths`` the tokens per text.
    """

    def join(waiting):
        ids, held_out, tokens, lengths = zip(*waiting)
        words, index = np.unique(np.concatenate(tokens), return_inverse=True)
        lengths, held_out = np.concatenate(lengths), pa.concat_arrays(held_out)
        columns = [
            pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([held_out.to_pylist()], pa.list_(pa.bool_())), pa.array([lengths.tolist()], pa.list_(pa.int32())),
            pa.array([words.tobytes()], pa.binary()), pa.array([pack_numbers(index)], pa.binary()), pa.array([len(index)], pa.int64()), pa.array([held_out.false_count], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_ids", "held_out", "lengths", "words", "tokens", "n_tokens", "n_training"])

    def cut(batches):
        waiting, size = [], 0
        for batch in batches:
            for first, tokens, text in text_tokens(batch.column(2)):
                lengths = np.bincount(text)
                own = batch.slice(first, len(lengths))
                waiting.append((own.column(0), own.column(1), tokens, lengths))
                size += len(tokens)
                if size >= PART_TOKENS:
                    yield join(waiting)
                    waiting, size = [], 0
        if waiting:
            yield join(waiting)

    fields = "doc_ids array<long>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, n_tokens long, n_training long"
    cut_rows = rows.select("doc_id", "held_out", "text").mapInArrow(cut, fields)
    return materialize(cut_rows.withColumn("part", F.monotonically_increasing_id()), "text-parts")


PART_COLUMNS = ["part", "doc_ids", "held_out", "lengths", "words", "tokens"]


def read_part(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A part's words, tokens, each token's text, and whether that is for training."""
    text = np.repeat(np.arange(len(row["lengths"])), row["lengths"])
    return np.frombuffer(row["words"], np.uint64), unpack_numbers(row["tokens"]), text, ~np.array(row["held_out"], bool)[text]


def part_ngrams(words: np.ndarray, tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a part's words, then of its distinct pairs, and each token's pair.

    A pair is a token with the one before it in its text.
    """
    before = np.full(len(tokens), len(words))
    before[1:] = np.where(text[1:] == text[:-1], tokens[:-1], len(words))
    pairs, pair = np.unique(before * len(words) + tokens, return_inverse=True)
    first = np.append(words, _START)[pairs // len(words)]
    return np.concatenate([words, mix(first * np.uint64(0xA24BAED4963EE407) + words[pairs % len(words)])]), pair


def count_words(parts: DataFrame) -> DataFrame:
    """Exact counts of all tokens for training: (word, n), where word is a 64-bit hash."""

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, _, training = read_part(row)
                counts = np.bincount(tokens[training], minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(words[counts > 0].view(np.int64)), pa.array(counts[counts > 0], pa.int64())], ["word", "n"])

    partial = parts.select(PART_COLUMNS).mapInArrow(count, "word long, n long")
    return materialize(partial.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def ngram_digits(parts: DataFrame, n: int) -> DataFrame:
    """Binary digits of the counts of each part's n-grams: (part, bucket, digits).

    Each of the filter's n regions is built and asked in one task.
    """

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, text, training = read_part(row)
                keys, pair = part_ngrams(words, tokens, text)
                counts = np.bincount(np.concatenate([tokens[training], pair[training] + len(words)]), minlength=len(keys))
                order, bounds = by_bucket(keys, n)
                used = np.flatnonzero(np.diff(bounds))
                own = [order[bounds[b] : bounds[b + 1]] for b in used]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(used), row["part"])), pa.array(used, pa.int32()), pa.array([pack_keys(keys[i]) for i in own], pa.binary()), pa.array([pack_numbers(counts[i]) for i in own], pa.binary()),
                ], ["part", "bucket", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        counts = [unpack_numbers(c) for c in table["counts"].to_pylist()]
        digits = answer_region(table["keys"].to_pylist(), np.concatenate(counts))
        own = np.split(digits, np.cumsum([len(c) for c in counts])[:-1])
        return pa.table({"part": table["part"], "bucket": table["bucket"], "digits": pa.array([d.tobytes() for d in own], pa.binary())})

    sent = parts.select(PART_COLUMNS).mapInArrow(send, "part long, bucket int, keys binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(answer, "part long, bucket int, digits binary")


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that are not held out, then score every row.

    ``held_out`` is a condition on the column ``doc_id``; null counts as false.
    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, both log10 probabilities of the whole text and its end. A null or
    empty text is its end alone; repeated rows are scored each on its own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    parts = text_parts(rows)
    n_tokens, n_train_texts = parts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0))).first()
    n_train_texts, n_regions = max(1, n_train_texts), max(16, math.ceil(n_tokens / REGION_TOKENS))
    words = count_words(parts)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, n_words = int(total[0]), int(total[1])
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order]))
    scale = n_train + ADDED * (n_words + 1)

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        known, known_counts = shared.value
        row = part.to_pylist()[0]
        distinct, tokens, text, _ = read_part(row)
        n = len(row["lengths"])
        at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        is_known = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
        exact = np.where(is_known, known_counts[at], 0) if len(known) else np.zeros(len(distinct))
        base = np.where(is_known, np.log10((exact + ADDED) / scale), 0)[tokens]
        keys, pair = part_ngrams(distinct, tokens, text)
        digits = np.zeros(len(keys), np.uint8)
        answered = sorted(zip(answers["bucket"].to_pylist(), answers["digits"].to_pylist()))
        digits[by_bucket(keys, n_regions)[0]] = np.frombuffer(b"".join(d for _, d in answered), np.uint8)
        counts = estimate(digits)
        single, both = counts[tokens], counts[pair + len(distinct)]
        before = np.empty(len(tokens))
        before[1:] = single[:-1]
        before[np.concatenate([[True], text[1:] != text[:-1]])] = n_train_texts
        chance = np.where(before > 0, np.minimum(both, before) / np.maximum(before, 1), 0)
        p = PAIR_WEIGHT * chance + (1 - PAIR_WEIGHT) * (single + ADDED) / scale
        rare = ~is_known[tokens]
        bounds = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": pa.array(row["lengths"], pa.int64()),
            "known": pa.array(np.bincount(text, ~rare, minlength=n).astype(np.int64)), "base": pa.array(np.bincount(text, base, minlength=n)), "score": pa.array(np.bincount(text, np.log10(p), minlength=n)),
            "rare": pa.ListArray.from_arrays(pa.array(bounds), pa.array(distinct[tokens[rare]].view(np.int64))),
        })

    fields = "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>"
    answered = parts.select(PART_COLUMNS).groupBy("part").cogroup(ngram_digits(parts, n_regions).groupBy("part")).applyInArrow(score, fields)
    scored = materialize(answered.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("k"))
    counted = rare.join(words, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    others = counted.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("also_known"), F.sum(F.col("k") * F.log10((F.col("n") + ADDED) / scale)).alias("also_base")
    )
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("also_base", F.lit(0.0))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, holding out those whose id's checksum ends in 0."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
