"""Similarity links against brute force.  All texts and vectors are made up for the tests."""

import random

import numpy as np

from tidings.llm import decontaminate, embeddings, jaccard
from tidings.operators.graph import connected_components


def reachable(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(50, 90)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect()}
    assert got == reachable(pairs, {n for p in pairs for n in p})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_link_as_their_word_sets_do(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rng = random.Random(2)
    base = [f"w{rng.randint(0, 400)}" for _ in range(150)]
    texts = []
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(150)] = "new"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0], "short text", "short text", "other text", "", "", None, " \n"]
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    ids = range(len(texts))
    pairs = [(a, b) for a in ids for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = reachable(pairs, ids)
    df = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard.link_texts(df).collect()}
    assert got.pop(None).n_links == 0
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in p for p in pairs) for i in ids}
    assert {i: r.class_id for i, r in got.items()} == root and all(r.kept == (root[i] == i) for i, r in got.items())
    assert jaccard.link_texts(df.limit(0)).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows = jaccard.plan_bands(0.8, 0.998)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.998


def test_vectors_link_within_labels(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    rows = []
    for i in range(300):
        v = centres[i % 12] + 0.22 * rng.standard_normal(32)
        rows.append((i, v.astype(np.float32).tolist(), i % 2 if i % 50 else None))
    rows += [(300, rows[1][1], 1), (301, None, 1), (302, [0.0] * 32, 1), (303, [1.0] * 31 + [None], 1), (304, [float("nan")] * 32, 1),
             (305, [1.0, 2.0], 1), (306, [1.0, 2.0], 1), (307, [], 0)]
    pairs = []
    for a, va, la in rows:
        for b, vb, lb in rows[: a]:
            if la is not None and la == lb and va and vb and len(va) == len(vb) and None not in va and None not in vb:
                x, y = np.array(va, float), np.array(vb, float)
                if np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any() and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y):
                    pairs.append((a, b))
    got = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    found, true = sum(r.n_links for r in got.values()), 2 * len(pairs)
    assert len(got) == len(rows) and 0.97 * true <= found <= true and true > 1000
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (0, 301, 302, 303, 304, 307)) and got[306].component_id == 305


def test_tiles_catch_reordered_passages(spark):
    item = " ".join(f"word{i}" for i in range(40))
    w = item.split()
    documents = [(1, "Intro. " + item.upper().replace(" ", ", ") + " end"), (2, " ".join(w[20:] + ["and"] * 9 + w[:20])),
                 (3, " ".join(w[:12])), (4, " ".join(w[::-1])), (5, None), (6, ""), (7, item + " " + item)]
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None), (None, item)], "item_id long, text string")
    df = spark.createDataFrame(documents, "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.leaks(df, items).collect()}
    assert sorted(found) == [1, 2, 7] and found[2].tiles == 2 and found[2].coverage == 1.0 and found[1].item_id == 10
    assert decontaminate.leaks(df, items.limit(0)).count() == 0


def test_longer_tiles_come_first():
    item, text = np.arange(1, 31, dtype=np.uint64), np.array([*range(1, 11), 0, *range(6, 25), 0, *range(22, 31)], np.uint64)
    assert decontaminate.tile(item, text) == [(5, 11, 19), (24, 34, 6), (0, 0, 5)]
