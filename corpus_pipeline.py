"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
each result as Parquet below the shared work folder and reads it back for the
next stage, so a stage's work is never repeated. All but the last return the
columns they were given. Rows without a doc_id can't be singled out and are
kept by the filtering stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import decontaminate, near_duplicates, packing, quality, repeats
from fleetmart.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``."""
    return docs.join(materialize(ids.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and junk, as learned from the labels."""
    model = quality.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, quality.assess(docs, model, F.col("source"), F.col("lang")).where("not keep"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.duplicate_groups(docs)
    return _without(docs, groups.where("doc_id != group_id")).dropDuplicates(["doc_id", "text"])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left empty.

    Characters of which a cut leaves only some bytes go as well.
    """
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or octet_length(kept) > 0")
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("�"), F.lit("")))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(columns.get(name, F.col("rest").getField(name)).alias(name) for name in docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into windows of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
