"""A sparse document-term matrix of a whole corpus, in shards.

Texts are cut into shards of a few megabytes. Each shard is a matrix in CSR form
(one row per text, one entry per distinct word). The words of all shards are then
numbered together, so that a column means the same word in every shard. Only each
shard's distinct words are shuffled for that, never the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.textarrays import WHITE_SPACE, join_words, prefix_hashes, span_hashes, text_chunks, word_spans
from fleetmart.session import materialize

#: Bytes of text per shard, about; a longer text is a shard of its own.
SHARD_BYTES = 2_000_000

#: Shards that a task holds at once when it writes or reads them.
GROUP_SHARDS = 4

#: Words that one region numbers, on average; a word counts once per shard.
REGION_WORDS = 500_000


def count_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """CSR arrays of the texts' words: row offsets, columns and counts. Then the words
    of the columns, in the order of their hashes, joined by spaces.

    Words are the longest runs without ASCII white space, case-sensitive.
    """
    n = len(offsets) - 1
    if not len(data):
        return np.zeros(n + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([""], pa.large_string())
    starts, ends, rows = word_spans(~WHITE_SPACE[data], offsets)
    _, first, column = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    entries, counts = np.unique(rows * max(1, len(first)) + column, return_counts=True)
    row_of_entry, columns = np.divmod(entries, max(1, len(first)))
    words = join_words(data, starts[first], ends[first], np.zeros(len(first), np.int64), 1)
    return np.searchsorted(row_of_entry, np.arange(n + 1)), columns, counts, words


def cut_shards(docs: DataFrame, text_col: str, kept: list[str]) -> DataFrame:
    """One row per shard, its words numbered within the shard: (documents, offsets,
    columns, counts, words, n_terms, shard); ``documents`` holds the ``kept`` columns."""

    def cut(batches):
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), SHARD_BYTES):
                row_offsets, columns, counts, words = count_terms(data, offsets)
                lists = [batch.column(0).slice(first, len(offsets) - 1), *(pa.array(a, pa.int32()) for a in (row_offsets, columns, counts))]
                n_terms = pa.array([int(columns.max(initial=-1)) + 1], pa.int64())
                yield pa.RecordBatch.from_arrays([*(pa.ListArray.from_arrays([0, len(a)], a) for a in lists), words.cast(pa.binary()), n_terms], ["documents", "offsets", "columns", "counts", "words", "n_terms"])

    rows = docs.select(F.struct(*kept).alias("document"), F.col(text_col).alias("text"))
    document = rows.schema["document"].dataType.simpleString()
    fields = f"documents array<{document}>, offsets array<int>, columns array<int>, counts array<int>, words binary, n_terms long"
    return rows.mapInArrow(cut, fields).withColumn("shard", F.monotonically_increasing_id())


def number_words(shards: DataFrame, n_regions: int) -> DataFrame:
    """Give every word of (shard, words) a number that all shards share.

    The words are spread over regions by their hash, and each region numbers its own.
    Rows with a shard hold the ``numbers`` of those of its words that lie in
    ``region``, in the shard's order. Rows without one hold a region's ``words`` in the
    order of their numbers, which are region, region + n_regions and so on.
    """

    def send(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), 1):
                if not len(data):
                    continue
                starts, ends, _ = word_spans(~WHITE_SPACE[data], offsets)
                hashes = span_hashes(prefix_hashes(data), starts, ends)
                region = ((hashes >> np.uint64(32)) * np.uint64(n_regions) >> np.uint64(32)).astype(np.int64)
                used, first = np.unique(region, return_index=True)
                words = join_words(data, starts, ends, np.searchsorted(used, region), len(used))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), batch.column(0)[row].as_py())), pa.array(used, pa.int32()), words.cast(pa.binary())], ["shard", "region", "words"])

    def number(table: pa.Table) -> pa.Table:
        lists = pc.split_pattern(table["words"].combine_chunks().cast(pa.large_binary()), " ")
        known = lists.values.dictionary_encode()
        region = table["region"][0].as_py()
        numbers = known.indices.to_numpy().astype(np.int64) * n_regions + region
        own = pa.ListArray.from_arrays(lists.offsets.cast(pa.int32()), pa.array(numbers))
        answers = pa.table({"shard": table["shard"], "region": table["region"], "numbers": own, "words": pa.nulls(len(own), pa.binary())})
        words = pa.array([b" ".join(known.dictionary.to_pylist())], pa.binary())
        return pa.concat_tables([answers, pa.table({"shard": pa.nulls(1, pa.int64()), "region": pa.array([region], pa.int32()), "numbers": pa.nulls(1, own.type), "words": words})])

    sent = shards.select("shard", "words").mapInArrow(send, "shard long, region int, words binary")
    return sent.groupBy("region").applyInArrow(number, "shard long, region int, numbers array<long>, words binary")


def term_matrix(docs: DataFrame, text_col: str, kept: list[str]) -> tuple[DataFrame, DataFrame]:
    """The corpus as CSR shards, and the dictionary (word, term) of their columns.

    A shard has the columns documents, offsets, terms and counts: its row i holds
    the entries from offsets[i] to offsets[i + 1], and the word of terms[j] stands
    counts[j] times in documents[i]. Terms are in ascending order within a row. A
    null or empty text is an empty row; repeated rows are rows of their own; without
    documents there are no shards.
    """
    shards = materialize(cut_shards(docs, text_col, kept), "term-shards", GROUP_SHARDS)
    n_terms = shards.agg(F.coalesce(F.sum("n_terms"), F.lit(0))).first()[0]
    n_regions = max(1, -(-n_terms // REGION_WORDS))
    numbered = materialize(number_words(shards, n_regions), "term-numbers")
    words = numbered.where("shard is null").select("region", F.posexplode(F.split(F.col("words").cast("string"), " ")).alias("place", "word"))
    dictionary = words.select("word", (F.col("place").cast("long") * n_regions + F.col("region")).alias("term"))

    def renumber(shard: pa.Table, answers: pa.Table) -> pa.Table:
        documents, offsets, columns, counts = (shard[c].combine_chunks()[0].values for c in ("documents", "offsets", "columns", "counts"))
        order = np.argsort(answers["region"].to_numpy())
        numbers = answers["numbers"].combine_chunks().take(pa.array(order)).flatten().to_numpy()
        row = np.repeat(np.arange(len(documents)), np.diff(offsets))
        terms = numbers[columns.to_numpy()]
        order = np.lexsort((terms, row))
        lists = {"documents": documents, "offsets": offsets, "terms": pa.array(terms[order]), "counts": counts.take(pa.array(order))}
        return pa.table({name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in lists.items()})

    document = shards.schema["documents"].dataType.simpleString()
    answers = numbered.where("shard is not null").select("shard", "region", "numbers")
    matrix = shards.drop("words", "n_terms").groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        renumber, f"documents {document}, offsets array<int>, terms array<long>, counts array<int>"
    )
    return matrix, dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each document's kept columns, with n_words (the sum of its row) and
    n_distinct (the row's entries)."""

    def total(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                documents, offsets, counts = (c[i].values for c in batch.columns)
                offsets, sums = offsets.to_numpy(), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([documents, pa.array(np.diff(sums[offsets])), pa.array(np.diff(offsets).astype(np.int64))], ["document", "n_words", "n_distinct"])

    document = matrix.schema["documents"].dataType.elementType.simpleString()
    totals = matrix.select("documents", "offsets", "counts").mapInArrow(total, f"document {document}, n_words long, n_distinct long")
    return totals.select("document.*", "n_words", "n_distinct")
