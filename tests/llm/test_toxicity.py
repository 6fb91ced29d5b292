"""The toxicity model on held-out texts and against a plain FTRL update. All texts are
made up, and so are the words that stand for insults."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetmart.llm import toxicity

NEUTRAL = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sé", "bo", "di") for b in ("", "ta", "vo", "xi", "pu", "den", "gra", "sol")]


def made_up(i: int) -> tuple[str, int]:
    """A text that is toxic if it holds "vrak", or "grel" right before "bok"."""
    pick = random.Random(i)
    words = pick.choices(NEUTRAL, k=pick.randint(20, 80)) + ["grel"] * (i % 3 == 0) + ["bok"] * (i % 3 == 1)
    pick.shuffle(words)
    if i % 8 == 0:
        words.insert(pick.randrange(len(words)), "Vrak!")
    if i % 8 == 4:
        at = pick.randrange(len(words))
        words[at:at] = ["grel", "bok"]
    return " ".join(words), int(i % 4 == 0)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(i)[0], 1.0, "x") for i in range(2400)]
    rows += [(9000, None, 1.0, "x"), (9001, "", 1.0, "x"), (9002, "ka " * 200_000 + "vrak", 1.0, "x"), (9003, "?! ...", 1.0, "x"), (8, made_up(8)[0], 1.0, "x"), (None, "ka vrak", 1.0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, row string").repartition(3)


def test_held_out_texts_are_told_apart(spark, docs):
    labels = spark.createDataFrame([(i, made_up(i)[1], 1) for i in range(1800)] + [(None, 1, 0), (5, None, 0), (77_777, 1, 0)], "doc_id long, toxic int, quality int")
    model = toxicity.train_on_labels(docs, labels)
    assert 0 < len(model.buckets) < 400
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    held_out = [(r["predicted"], made_up(r["doc_id"])[1]) for r in rows if r["doc_id"] is not None and 1800 <= r["doc_id"] < 2400]
    assert np.mean([p == t for p, t in held_out]) > 0.97
    by_id = {r["doc_id"]: r["score"] for r in rows}
    assert by_id[9000] == by_id[9001] == by_id[9003] < 0.5 < min(by_id[9002], by_id[None])
    again = toxicity.train_on_labels(docs.repartition(7), labels)
    assert np.array_equal(again.buckets, model.buckets) and np.array_equal(again.weights, model.weights)


def test_updates_follow_the_ftrl_rule():
    rows, labels = [np.array([1, 2]), np.array([2, 3]), np.array([1, 3]), np.array([1, 2, 3])] * 3, np.array([1.0, 0, 1, 0] * 3)
    model = toxicity.fit_ftrl(rows, labels, rate=0.5, smoothing=1.0, l1=0.2, l2=0.1, epochs=2)
    z, n, bias, bias_n = {}, {}, np.log(6.5 / 6.5), 0.0
    weight = lambda i: 0.0 if abs(z.get(i, 0)) <= 0.2 else -(z[i] - np.sign(z[i]) * 0.2) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
    for _ in range(2):
        for features, label in zip(rows, labels):
            w = {i: weight(i) for i in features.tolist()}
            g = 1 / (1 + np.exp(-(sum(w.values()) + bias))) - label
            for i in w:
                sigma = ((n.get(i, 0) + g * g) ** 0.5 - n.get(i, 0) ** 0.5) / 0.5
                z[i], n[i] = z.get(i, 0) + g - sigma * w[i], n.get(i, 0) + g * g
            bias_n += g * g
            bias -= 0.5 / (1 + bias_n**0.5) * g
    assert dict(zip(model.buckets.tolist(), model.weights.tolist())) == pytest.approx({i: weight(i) for i in z if weight(i)}, rel=1e-5)
    assert model.bias == pytest.approx(bias)


def test_without_labels_only_the_share_is_known(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, empty)).collect()}
    assert scores == {0.5}
    one_kind = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    scores = {r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, one_kind)).collect()}
    assert len(scores) == 1 and scores.pop() < 0.05
    nobody = docs.limit(0)
    assert toxicity.score_toxicity(nobody, toxicity.train_on_labels(nobody, one_kind)).collect() == []
