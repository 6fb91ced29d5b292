"""How a corpus's quality filters interact.

Filters that are applied one after another hide each other's work: a document that
the first one removes never reaches the second. The audit counts, for every part of
the corpus and every order of the filters, what each filter removes at its step,
what it would have removed as well, what only it catches, how many good and toxic
documents it costs, and its fair share of all removals (its Shapley value times the
number of orders).

Only one small row per document is shuffled; all orders are then worked out from the
number of documents per combination of failed filters.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.term_matrix import row_totals, term_matrix
from fleetmart.session import materialize

#: Filters an audit may have: their orders are listed in full.
MAX_FILTERS = 6

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def _outcomes(names: list[str]) -> list[tuple]:
    """(failed, filter, before, kept, removed, redundant, alone, share) for each set of
    failed filters, each filter and each set of filters applied before it."""
    rows = []
    for failed in range(1 << len(names)):
        for i, name in enumerate(names):
            own = failed >> i & 1
            for before in range(1 << len(names)):
                if not before >> i & 1:
                    gone = bool(failed & before)
                    share = factorial(len(names)) // failed.bit_count() if own else 0
                    rows.append((failed, name, before, int(not gone and not own), int(own and not gone), int(own and gone), int(failed == 1 << i), share))
    return rows


def _steps(names: list[str]) -> list[tuple]:
    """(filter, before, filter_order, step) for every order of the filters."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return [(name, sum(bit[b] for b in order[:i]), "".join(order), i + 1) for order in permutations(names) for i, name in enumerate(order)]


def interactions(documents: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Audit ``filters`` (conditions under which a document fails) in every order.

    ``documents`` has a column ``part`` and the conditions ``good`` and ``toxic``.
    A null condition counts as false. Returns one row per part, filter_order and step.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    spark, names = documents.sparkSession, list(filters)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    counts = documents.select("part", failed.alias("failed"), "good", "toxic").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )
    # Both tables depend only on the number of filters.
    outcomes = spark.createDataFrame(_outcomes(names), "failed int, filter string, before int, kept int, removed int, redundant int, alone int, share int")
    steps = spark.createDataFrame(_steps(names), "filter string, before int, filter_order string, step int")
    per_step = counts.join(F.broadcast(outcomes), "failed").groupBy("part", "filter", "before").agg(
        F.sum(F.col("n") * F.col("kept")).alias("kept"),
        F.sum(F.col("n") * F.col("removed")).alias("removed"),
        F.sum(F.col("n") * F.col("redundant")).alias("redundant"),
        F.sum(F.col("n") * F.col("alone")).alias("unique_fails"),
        F.sum(F.col("n_good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("n_toxic") * F.col("removed")).alias("toxic_lost"),
        F.sum(F.col("n") * F.col("share")).alias("shapley"),
    )
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return per_step.join(F.broadcast(steps), ["filter", "before"]).select("part", "filter_order", "step", *measures)


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters over (doc_id, text, source) and (doc_id, quality, toxic).

    A document fails A with under 50 words, B if under 65 % of its words are
    different, C if over 5 % of its characters are the letters A to Z, D if it holds
    one of ``#$%&*|``, and E if a document with a smaller id has the same text.

    A null text is empty, a null source the empty part. Rows without an id are
    nobody's copy. Repeated rows count each, and none is the other's copy. Of several
    labels for one id, any good or toxic one counts. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITAL_PERCENT * F.length(text)).alias("capitals"),
        text.rlike(SYMBOLS).alias("symbols"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    matrix, _ = term_matrix(rows, "text", ["doc_id", "part", "capitals", "symbols", "digest"])
    measured = materialize(row_totals(matrix), "filter-audit")
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Both joins are on the id, which spreads a text that many documents have.
    flagged = measured.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    return interactions(flagged, {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("doc_id").isNotNull() & F.col("first").isNull(),
    })


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters over all documents, with their sources as parts."""
    return audit_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
