"""The filter audit against a plain replay of every order, and its matrix against
counted words. All texts are made up; some are damaged on purpose."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from fleetmart.llm import filter_audit, term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    long = " ".join(f"word{i}" for i in range(60))
    rows = {
        1: (long, "a"), 2: (long, "b"), 3: (long + " #1", "a"), 4: ("SHOUT " * 80, "a"), 5: (None, None), 6: ("", "a"), 7: ("same word " * 40, "b"),
        8: ("same word " * 40, "a"), 9: ("Ünï code spaces 100 %", "b"), 10: ("ABC " + "x " * 30, None), 11: (" \t\r\n\x0b\x0c", "a"),
        12: (" ".join(f"{i:x}" for i in range(30_000)), "b"), 13: ("A" + "é" * 19, "a"), 14: ("A" + "é" * 18, "a"), 15: ("x\x1cy", "a"),
    }
    return rows | {i: (f"filler {i % 7} " * (i % 40), "ab"[i % 2]) for i in range(20, 160)}


def replay(rows, labels):
    """Apply the filters one by one, in every order."""
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    fails = []
    for i, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        bad = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        fails.append((source or "", {f for f in bad if bad[f]}, *labels.get(i, (None, None))))
    parts, out = {f[0] for f in fails}, {}
    shares = Counter()
    for order in permutations("ABCDE"):
        left = fails
        for step, f in enumerate(order, 1):
            gone = [r for r in left if f in r[1]]
            left = [r for r in left if f not in r[1]]
            for p in parts:
                here = [r for r in gone if r[0] == p]
                failing = [r for r in fails if r[0] == p and f in r[1]]
                shares[p, f] += len(here)
                out[p, "".join(order), step] = [
                    sum(r[0] == p for r in left), len(here), len(failing) - len(here), sum(r[1] == {f} for r in failing), sum(r[2] == 1 for r in here), sum(r[3] == 1 for r in here),
                ]
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, n long").repartition(3)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_documents(docs, known).collect()}


def test_audit_equals_a_replay_of_every_order(spark, texts):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in texts if i % 3} | {7: (None, None)}
    rows = [(i, *t) for i, t in texts.items()]
    rows += [rows[0], rows[6]]  # repeated rows
    assert audited(spark, rows, labels) == replay(rows, labels)


def test_an_empty_corpus_has_no_parts(spark):
    assert audited(spark, [], {}) == {}


def test_a_corpus_of_empty_texts_fails_for_length(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " ", "a")]
    assert audited(spark, rows, {}) == replay(rows, {})


def test_matrix_counts_every_word_under_one_number(spark, texts, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 2000)
    monkeypatch.setattr(term_matrix, "REGION_WORDS", 3000)
    docs = spark.createDataFrame([(i, t[0]) for i, t in texts.items()], "doc_id long, text string").repartition(2)
    matrix, dictionary = term_matrix.term_matrix(docs, "text", ["doc_id"])
    words = {r["term"]: r["word"] for r in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    shards = matrix.collect()
    assert len(shards) > 5
    found = {}
    for s in shards:
        for i, d in enumerate(s["documents"]):
            a, b = s["offsets"][i], s["offsets"][i + 1]
            assert s["terms"][a:b] == sorted(set(s["terms"][a:b]))
            found[d["doc_id"]] = dict(zip((words[t] for t in s["terms"][a:b]), s["counts"][a:b]))
    assert found == {i: dict(Counter(WORD.findall(t[0] or ""))) for i, t in texts.items()}


def test_a_task_holds_few_shards_at_once(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 100)
    docs = spark.range(0, 60, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 20) as text")
    matrix, _ = term_matrix.term_matrix(docs, "text", ["doc_id"])
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in matrix.inputFiles() if "/term-shards/" in f]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) > 20 and max(groups) <= term_matrix.GROUP_SHARDS
