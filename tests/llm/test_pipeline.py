"""Filtering stages of the pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, source string, n_chars long"


def test_copies_go_and_odd_rows_stay(spark):
    text, other = prose(1, 120), prose(2, 120)
    copy = text.replace(text.split()[60], "changed")
    texts = [(1, text), (2, copy), (3, text), (3, text), (4, other), (5, None), (6, ""), (7, "two words")]
    docs = spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "").count() == 0


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared, own = prose(3, 60), [prose(4, 40), prose(5, 40)]
    texts = [(1, f"{own[0]} {shared}"), (2, f"{shared} {own[1]}"), (3, shared), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in texts], SCHEMA)
    cut = corpus_pipeline.cut_repeated_text(spark, docs, "")
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and set(rows) == {1, 2, 4, 5}
    assert rows[1].text == texts[0][1]
    assert rows[2].text.strip() == own[1] and rows[2].n_chars == len(rows[2].text)
