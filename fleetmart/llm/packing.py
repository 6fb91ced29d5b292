"""Pack token sequences of whole documents into fixed-size training windows.

Minimum bin slack: a document is cut into full windows and one remainder. For
each further window a subset-sum dynamic programme over the lengths that are
left (a bitset of reachable totals) picks the multiset closest to the window's
capacity. All documents of one length are interchangeable, so the programme
runs on the table of counts per length, which never has more rows than the
capacity, and one chosen multiset fills as many windows as its counts allow.
Spark tokenises, numbers the pieces of each length and looks up their place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.session import materialize

CAPACITY = 2048
END_ID = 1

#: Distinct words whose ids a Python worker remembers.
CACHED_WORDS = 1_000_000

#: White space to Python's ``split`` but not to the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, slot long"


class WordEncoder:
    """Ids of whole texts, encoding each distinct word once.

    Valid for tokenizers that never join characters across white space, so a
    text's ids are those of its words in a row. Ids are little-endian unsigned
    32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if any(c in text for c in _SEPARATORS):
                yield self._ids([text])[0]
                continue
            words = text.split()
            known = self._words
            missing = [w for w in set(words) if w not in known]
            if missing:
                if len(known) + len(missing) > CACHED_WORDS:
                    known.clear()
                    missing = list(set(words))
                known.update(zip(missing, self._ids(missing)))
            yield b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks with the words it knows."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: full windows of a document, then what is left of it.

    ``slot`` numbers the pieces of one length within a task. A null or empty
    text is the single end token.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encoder, slots, task = _encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc, start, length, zlib.crc32(piece), total, task, slots[length]))
                    slots[length] += 1
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "slot"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(cut, _PIECES)


def closest_multiset(counts: dict[int, int], capacity: int) -> Counter:
    """The available lengths, with repeats, whose total comes closest to the capacity.

    The longest available length is always taken. A total that is a power of
    two needs no padding either, so it is preferred to a total with slack.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    if total < room:
        powers = [1 << b for b in range(capacity.bit_length()) if longest <= 1 << b <= capacity]
        total = max((p - longest for p in powers if reach >> (p - longest) & 1), default=total)
    chosen = Counter({longest: 1})
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def fill_windows(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place every piece, given the number of pieces per length.

    Rows (length, first, last, per_window, sequence, offset): the pieces of
    that length numbered first to last - 1 go, per_window at a time, into
    consecutive windows from ``sequence`` on, starting at ``offset``.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        chosen = closest_multiset(left, capacity)
        windows = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + k * windows, k, sequence, offset))
            used[length] += k * windows
            left[length] -= k * windows
            if not left[length]:
                del left[length]
            offset += k * length
        sequence += windows
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with the window and offset each one goes to.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Null ids are kept, repeated rows are packed each on its own, and an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_into_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "packing")
    per_task = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "packing")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        fill_windows(counts, capacity) if counts else [],
        "length long, first long, last long, per_window long, sequence long, shift long",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(firsts, ["task", "length"]).withColumn("number", F.col("before") + F.col("slot"))
    # The plan has a few rows per length, and lengths stop at the capacity.
    p, q = numbered.alias("p"), F.broadcast(plan).alias("q")
    placed = p.join(q, (F.col("p.length") == F.col("q.length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
    at = F.col("number") - F.col("first")
    return placed.select(
        "doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(at / F.col("per_window"))).cast("long").alias("sequence_id"),
        (F.col("shift") + (at % F.col("per_window")) * F.col("p.length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
