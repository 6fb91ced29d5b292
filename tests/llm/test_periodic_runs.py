"""Run detection against a search of every period. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from fleetmart.llm import periodic_runs
from fleetmart.llm.textarrays import mix


def runs_by_every_period(words):
    """(start, length, period) of all runs, from comparing the words with themselves shifted."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, length, q) for (s, length), q in found.items())


def search(texts):
    lengths = [len(t) for t in texts]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(7))
    begin, stop, period = periodic_runs.word_runs(words, offsets)
    out = [[] for _ in texts]
    for b, e, q in zip(begin.tolist(), stop.tolist(), period.tolist()):
        text = int(np.searchsorted(offsets, b, "right")) - 1
        out[text].append((b - int(offsets[text]), e - b, q))
    return out


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_a_search_of_every_period(seed):
    pick = random.Random(seed)
    texts = []
    for _ in range(pick.randint(1, 8)):
        text = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randrange(80))]
        for _ in range(pick.randrange(4)):
            unit = [pick.randrange(3) for _ in range(pick.randint(1, 12))]
            at = pick.randint(0, len(text))
            text[at:at] = (unit * 9)[: len(unit) * pick.randint(3, 8) + pick.randrange(len(unit))]
        texts.append(text)
    texts += texts[:2]
    assert search(texts) == [runs_by_every_period(t) for t in texts]


def test_a_long_text_of_one_word_is_one_run():
    assert search([[1] * 100_000, [], [2] * 5]) == [[(0, 100_000, 1)], [], []]


def test_documents_collapse_to_their_first_periods(spark):
    texts = {
        1: "so it goes  and goes\tand goes and goes and goes on", 2: None, 3: "", 4: " \n", 5: "ha ha ha ha ha", 6: "ha ha ha ha ha ha", 7: "é ß é ß é ß é ß x x x x x x x",
        8: " ".join(f"w{i}" for i in range(60_000)) + " end of text" * 5_000, 9: "a\x1cb\x85c " * 7,
    }
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(6, texts[6], "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period long").repartition(2)
    found = periodic_runs.find_runs(docs)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        expected = [(60_000, 15_000, 3)] if r["doc_id"] == 8 else runs_by_every_period(words)
        dropped = {i for s, length, q in expected for i in range(s + q, s + length)}
        assert (r["n_words"], [tuple(x) for x in r["runs"]]) == (len(words), expected)
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    summary = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.summarize_runs(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert summary[7] == (2, 0, 8, 2, 4000, sha("0,8,2\n8,7,1\n"), sha("é ß x"))
    assert summary[2] == (0, None, None, None, None, sha(""), sha(""))


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(docs)).collect() == []
