"""Shared passages and groups of articles against brute force.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidings.operators import passages, ranking
from tidings.plans import sources


def made_up(count, seed=3):
    rng = random.Random(seed)
    base = [rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(120)]
    rows = []
    for i in range(count):
        own = [f"w{i}x{k}" for k in range(rng.randint(0, 15))]
        a = rng.randint(0, 100)
        rows.append((i, rng.choice(["s", "t", None]), [*own, *base[a : a + rng.randint(0, 40)], *own[:2]]))
    return [*rows, (count, "s", ["z"] * 60), (count + 1, "t", ["z"] * 30), (count + 2, "t", [])]


def test_covered_tokens_equal_brute_force(spark):
    rows, length = made_up(40), 12
    windows = {}
    for i, site, tokens in rows:
        for k in range(len(tokens) - length + 1):
            windows.setdefault(tuple(tokens[k : k + length]), []).append((i, site, k))
    want = {}
    for places in windows.values():
        if len({site for _, site, _ in places}) > 1:
            for i, _, k in places:
                want.setdefault(i, set()).update(range(k, k + length))
    texts = spark.createDataFrame([(i, s, random.choice([" ", ", ", "\n"]).join(t).upper()) for i, s, t in rows] + [(99, "s", None)],
                                  "line_id long, site string, maintext string").repartition(3)
    got = passages.covered_tokens(passages.shared_windows(texts, F.col("site"), length, 4), length)
    assert {r.line_id: r.n_covered for r in got.collect()} == {i: len(t) for i, t in want.items()} and len(want) > 10
    assert passages.shared_windows(texts.limit(0), F.col("site"), length, 4).count() == 0


def test_windows_of_repeated_and_missing_line_numbers(spark):
    shared = " ".join(f"t{k}" for k in range(12))
    rows = [(1, "s", shared), (1, "s", f"x {shared}"), (1, "s", "y " * 20), (None, None, shared), (None, "t", "z " * 11), (2, "s", None), (3, "t", "")]
    got = passages.shared_windows(spark.createDataFrame(rows, "line_id long, site string, maintext string"), F.col("site"), 12, 4)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 0, 1), (1, 1, 1), (None, 0, 1)]


def test_windows_are_hashed_after_common_anchors_are_known(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d f")], "line_id long, maintext string")
    plans, store = [], type(texts).checkpoint
    monkeypatch.setattr(type(texts), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    assert passages.shared_windows(texts, F.col("line_id"), 4, 2).count() == 2
    plan = next(p for p in plans if "LeftSemi" in p)
    assert 0 <= plan.find("MapInArrow") < plan.find("LeftSemi") and plan.count("MapInArrow") == 1


def test_groups_join_ids_copies_and_passages(spark):
    long = " ".join(f"t{k}" for k in range(60))
    rows = [(1, "a", "one"), (2, "a", "two"), (3, None, "Two!"), (4, "b", f"x {long}"), (5, "c", f"{long} y"), (6, None, long[:150]), (7, None, ""), (8, None, "?")]
    got = sources.article_groups(spark.createDataFrame(rows, "line_id long, id string, maintext string"))
    assert {r.line_id: r.group_id for r in got.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}


@pytest.mark.parametrize("seed", [1, 42])
def test_whole_groups_fill_the_test_split(spark, monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(ranking, "DEFAULT_BUCKET_BITS", 3)
    sizes = {g: rng.choice([1, 1, 2, 9, 40]) for g in range(100)}
    rows = spark.createDataFrame([(g,) for g, n in sizes.items() for _ in range(n)], "group_id long")
    got = {r.group_id: r.split for r in sources.split_groups(rows, seed=seed).collect()}
    test = sum(sizes[g] for g, s in got.items() if s == "test")
    assert len(got) == 100 and abs(test - sum(sizes.values()) / 10) <= max(sizes.values())
    assert got == {r.group_id: r.split for r in sources.split_groups(rows.repartition(5), seed=seed).collect()}


def test_training_files_hold_every_line_once(spark, tiny_dir):
    from tidings.plans.corpus import training_pairs
    from tidings.sources import tables as tb

    got = {r.line_id: r for r in sources.leak_free_training_files(spark, tiny_dir).collect()}
    pairs = {r.line_id: r for r in training_pairs(tb.articles(spark, tiny_dir)).collect()}
    assert {i: (r.title, r.maintext) for i, r in got.items()} == {i: (r.title, r.maintext) for i, r in pairs.items()}
    assert len({(r.group_id, r.split) for r in got.values()}) == len({r.group_id for r in got.values()}) and {r.split for r in got.values()} == {"train", "test"}


def test_newest_share_is_exact(spark):
    rows = spark.range(70).withColumn("id", F.col("id") * 1000)
    older, newest = ranking.split_newest(rows, "id")
    assert sorted(r.id for r in newest.collect()) == [1000 * i for i in range(63, 70)] and older.count() == 63
