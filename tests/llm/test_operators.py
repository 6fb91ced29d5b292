"""Training-data operators against brute force and exact round trips.

All texts are made up; some are damaged on purpose.
"""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmart.llm import decontaminate, language_model, licenses, near_duplicates, packing, permutation_index, quality, repeats, token_counts

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sé") for b in ("", "ta", "vo", "xi", "pu", "den", "gra")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = {i: prose(i, 120) for i in range(1, 13)}
    edited = base[3].split()
    edited[40] = "changed"
    shared = prose(99, 20)
    return base | {20: base[3], 21: " ".join(edited), 22: None, 23: "", 24: "?! ...", 25: "two words", 26: f"{prose(50, 60)} {shared}", 27: f"{shared} {prose(51, 3000)}", 28: "ka " * 400}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # An extra column with a name that the operators use themselves.
    rows = [(i, t, "x", i % 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n long").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeats_match_brute_force(docs, texts):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for p, s in enumerate(strings):
            if first.get(s, i) < i:
                gone[p : p + 50] = True
        for s in strings:
            first.setdefault(s, i)
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    rows = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == expected
    assert all(r["rest"]["row"] == "x" for r in rows)


def test_maximal_repeats_list_every_occurrence():
    data = [b"xabcdefy", b"zabcdefw", b"qabcdefy"]
    array = np.array([np.frombuffer(t, np.uint8) for t in data])
    first, last, length, text, place = repeats.maximal_repeats(array, np.full(3, 8), least=5)
    found = {(n, frozenset((int(t), int(p)) for t, p in zip(text[a : b + 1], place[a : b + 1]))) for a, b, n in zip(first, last, length)}
    assert found == {(6, frozenset({(0, 1), (1, 1), (2, 1)})), (7, frozenset({(0, 1), (2, 1)}))}


def test_near_duplicates_share_a_group(docs, texts):
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(docs).collect()}
    assert groups == {i: 3 if i in (20, 21) else i for i in texts}


def test_every_edited_copy_joins_its_original(spark):
    original = prose(606, 300).split()
    pick, rows = random.Random(7), [(0, " ".join(original))]
    for i in range(1, 400):
        copy = list(original)
        for at in pick.sample(range(300), pick.randrange(1, 15)):
            copy[at] = f"edit{pick.randrange(10**6)}"
        rows.append((i, " ".join(copy)))

    def runs(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    near = {i for i, t in rows if len(runs(t) & runs(rows[0][1])) >= 0.8 * len(runs(t) | runs(rows[0][1]))}
    groups = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(near) > 100
    assert near <= {r["doc_id"] for r in groups if r["group_id"] == 0}


def test_copies_of_copies_share_a_group(spark):
    # Each version replaces five more words, so that only neighbours are within 0.8 of each other.
    words, pick, rows = prose(707, 300).split(), random.Random(8), []
    for i, changed in enumerate(np.array_split(pick.sample(range(300), 150), 30)):
        rows.append((i, " ".join(words)))
        for at in changed:
            words[at] = f"edit{pick.randrange(10**6)}"
    groups = near_duplicates.duplicate_groups(spark.createDataFrame([*rows, (99, prose(708, 300))], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in groups} == {99: 99} | {i: 0 for i in range(30)}


def test_benchmark_items_are_found(spark, texts, docs):
    words = texts[5].split()
    verbatim, reworded = words[30:60], words[70:100]
    reworded[3] = reworded[11] = reworded[17] = "other"
    items = [(1, " ".join(verbatim)), (2, " ".join(reworded)), (3, prose(777, 30)), (4, None), (5, "")]
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(5, 1), (5, 2)}


def test_widespread_benchmark_items_are_found(spark):
    item = prose(5005, 25)
    reworded = item.split()
    reworded[6] = reworded[15] = "other"
    rows = [(i, f"{prose(1000 + i, 90)} {item if i % 4 else ' '.join(reworded)} {prose(2000 + i, 90)}" if i % 2 == 0 else prose(i, 200)) for i in range(80)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(range(0, 80, 2))


def test_literal_copies_are_found_among_many_items(spark):
    texts = {i: prose(i, 300) for i in range(400)}
    items = [(i * 10 + k, " ".join(t.split()[k * 60 + 7 : k * 60 + 22])) for i, t in texts.items() for k in range(4)] + [(9000, " ".join(texts[3].split()[50:53]))]
    found = decontaminate.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i // 10, i) for i, _ in items[:-1]} | {(3, 9000)} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_section_tokens_add_up(docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = token_counts.section_tokens(docs.withColumn("text", F.replace("text", F.lit(" ka"), F.lit("\nka"))), ranks).collect()
    per_doc = Counter()
    for r in rows:
        per_doc[r["doc_id"]] += r["n_tokens"]
    assert all(per_doc[r["doc_id"]] == r["doc_tokens"] for r in rows) and set(per_doc) == set(texts)
    ends, starts = np.array([3, 8, 10]), np.array([0, 5])
    assert [token_counts.attribute_tokens(ends, starts, rule).tolist() for rule in ("first", "last", "most")] == [[2, 1], [1, 2], [1, 2]]


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((300, 8)).round(1)
    vectors[7] = vectors[9] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = permutation_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 300, 20):
        order = np.lexsort((np.arange(300), -(vectors @ vectors[q])))
        assert got[q] == [i for i in order if i != q][:5]


def test_repeated_vectors_count_once(spark):
    vectors = np.random.default_rng(4).standard_normal((4000, 16))
    rows = [(i, v.tolist(), "x", 1.0) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 3 + rows[20:400:20] + rows[1:900]
    found = permutation_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, score double"), F.col("id") % 20 == 0)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    hits = 0
    for q in range(0, 4000, 20):
        assert sorted(got[q]) == list(range(1, 21)) and len(set(got[q].values())) == 20 and q not in got[q].values()
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & set(got[q].values()))
    assert hits >= 0.9 * 20 * 200


def test_block_products_equal_plain_algebra():
    pick = np.random.default_rng(2)
    texts, weights = [pick.integers(0, 301, n).astype("<i4") for n in (0, 5, 3000, 64, 700)], pick.uniform(0.1, 5, 300)
    entries = decontaminate.passages(texts, weights)
    matrix = np.zeros((len(entries[3]), 300))
    matrix[entries[0], entries[1]] = entries[2]
    test = pick.standard_normal((300, 20))
    assert np.allclose(decontaminate.gram_times(entries, test), matrix.T @ (matrix @ test), rtol=1e-4, atol=1e-3)
    rows = matrix @ test
    assert np.allclose(decontaminate.latent_rows(entries, test.astype(np.float32)), rows / np.linalg.norm(rows, axis=1, keepdims=True), atol=1e-5)


def test_quality_separates_held_out_documents(spark):
    rows = [(i, prose(i, 60) + (" vile" if i % 4 == 0 else ""), f"h{i % 5}", "p") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    model = quality.train_on_labels(docs, labels)
    kept = {r["doc_id"]: r["keep"] for r in quality.assess(docs, model, F.col("host"), F.col("path")).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(200, 400))


def test_packed_pieces_hold_every_token_once(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    ids = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    rows = packing.pack(docs, tokenizer).collect()
    seen, windows = Counter(), {}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        seen[r["doc_id"]] += r["length"]
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(t) for i, t in ids.items()}
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_windows_are_filled_exactly_where_lengths_allow():
    rows = packing.fill_windows({60: 4, 40: 2, 20: 6}, capacity=100)
    assert max(sequence + (last - first) // k for _, first, last, k, sequence, _ in rows) == 5


def test_licences_and_suppression(spark):
    cases = {
        1: ("Licensed under the Apache License, Version 2.0.", "apache", "apache,apache-2.0", 3),
        2: ("cc by cc-by-nc 4.0", "cc-by", "cc-by,cc-by-nc", 0),
        3: ("x\x00GNU General  Public License v3", "gpl", "gpl,gpl-3.0", 1),
        4: ("SPDX-License-Identifier: MIT", "", "mit", None),
        5: ("Committed to the mit of it", "", "", None),
        6: (None, "", "", None),
    }
    rows = licenses.scan(spark.createDataFrame([(i, c[0]) for i, c in cases.items()], "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["base_labels"], r["labels"], r["first_word"]) for r in rows} == {i: c[1:] for i, c in cases.items()}


def test_licence_texts_without_a_name_are_found(spark):
    cases = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived",
        "": "Permission is granted to park here; this is free. All people use the software.",
    }
    rows = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(cases.values())], "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(rows, key=lambda r: r["doc_id"])] == list(cases)


def test_base_scores_match_brute_force(docs, texts):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


@pytest.mark.parametrize("region_tokens", [20, 1_000_000])
def test_pair_scores_match_brute_force_in_any_number_of_regions(spark, monkeypatch, region_tokens):
    monkeypatch.setattr(language_model, "REGION_TOKENS", region_tokens)
    monkeypatch.setattr(language_model, "PART_TOKENS", 500)
    texts = {i: prose(i // 2, 30) for i in range(60)}
    rows = language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.lit(False)).collect()
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    words = Counter(w for t in tokens.values() for w in t)
    pairs = Counter(p for t in tokens.values() for p in zip([0, *t], t))
    scale = sum(words.values()) + 0.1 * (len(words) + 1)

    def middle(n):
        return (2 ** (n.bit_length() - 1) + 2 ** n.bit_length() - 1) / 2

    assert len(rows) == len(texts)
    for r in rows:
        own, expected = tokens[r["doc_id"]], 0
        for before, word in zip([0, *own], own):
            n_before = middle(words[before]) if before else len(texts)
            expected += math.log10(0.1 * min(middle(pairs[before, word]), n_before) / n_before + 0.9 * (middle(words[word]) + 0.1) / scale)
        # A Bloom filter may overstate a few counts.
        assert r["score"] == pytest.approx(expected, rel=0.02)


def test_words_and_pairs_seen_once_count(spark):
    rows = language_model.score_texts(spark.createDataFrame([(1, "red fox"), (2, "red fox"), (3, "fox red")], "doc_id long, text string"), F.col("doc_id") > 1).collect()
    # Three tokens for training, all different: red, fox and the end.
    single = 0.9 * 1.1 / (3 + 0.1 * 4)
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[1] == score[2] == pytest.approx(3 * math.log10(0.1 + single))
    assert score[3] == pytest.approx(3 * math.log10(single))


def test_empty_tables_give_empty_results(spark, docs, tokenizer, scratch):
    none = docs.where("false")
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    model = quality.train_on_labels(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    results = [
        repeats.remove_repeats(none), near_duplicates.duplicate_groups(none), decontaminate.contaminated(none, items), packing.pack(none, tokenizer),
        licenses.scan(none), language_model.score_texts(none, F.lit(False)), permutation_index.nearest_neighbours(vectors, F.lit(True)),
        quality.assess(none, model, F.col("row"), F.col("n")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontaminate.contaminated(docs, items.where("false")).count() == 0
