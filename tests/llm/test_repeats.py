"""Repeated words and bytes against brute force.  All texts are made up for the tests."""

import random

import pytest

from tidings.llm import bwt, debruijn
from tidings.llm.paths import Windows


def texts(seed):
    rng = random.Random(seed)
    words = ["aa", "b", "é", "ccc", "dd,"]
    base = [rng.choice(words) for _ in range(60)]
    out = []
    for _ in range(25):
        a = rng.randint(0, 50)
        own = [rng.choice(words) for _ in range(rng.randint(0, 12))]
        out.append(rng.choice([" ", "\n", "  \t"]).join(own + base[a : a + rng.randint(0, 30)] + own[:3]))
    return [*out, out[0], out[0], "", None, "   ", "aa " * 70, "x" * 300]


@pytest.mark.parametrize("seed", [1, 2])
def test_words_of_later_copies_go(spark, seed):
    rows = list(enumerate(texts(seed)))
    kind = Windows(length=6, gram=2)
    seen, want = set(), {}
    for i, text in rows:
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for k in range(len(words) - 5):
            window = tuple(words[k : k + 6])
            if window in seen:
                cut[k : k + 6] = [True] * 6
            seen.add(window)
        want[i] = (len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode())
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in debruijn.remove_repeats(df, kind).collect()} == want


@pytest.mark.parametrize("block_paths", [1000, 1])
def test_bytes_of_all_copies_go(spark, block_paths, monkeypatch):
    # With room for one path in a block, all strings are counted by hash instead.
    monkeypatch.setattr(bwt, "BLOCK_PATHS", block_paths)
    rows, length = list(enumerate(texts(3))), 20
    counts = {}
    data = {i: (t or "").encode() for i, t in rows}
    for d in data.values():
        for k in range(len(d) - length + 1):
            counts[d[k : k + length]] = counts.get(d[k : k + length], 0) + 1
    want = {}
    for i, d in data.items():
        cut = [False] * len(d)
        for k in range(len(d) - length + 1):
            if counts[d[k : k + length]] > 1:
                cut[k : k + length] = [True] * length
        want[i] = bytes(b for b, c in zip(d, cut) if not c).decode("utf-8", "ignore")
    df = spark.createDataFrame([(i, t, "s", -i, "r") for i, t in rows], "doc_id long, text string, spans string, _id long, row string")
    got = bwt.remove_repeats(df, Windows(length=length, gram=5, of_bytes=True))
    assert got.columns == df.columns
    assert {r.doc_id: r.text or "" for r in got.collect()} == want
    assert {(r.spans, r._id + r.doc_id, r.row) for r in got.collect()} == {("s", 0, "r")}


def test_repeated_runs_of_few_words_stay(spark):
    many, few = " ".join(f"w{i}" for i in range(30)), "a-very-long-word-that-stands-here-in-two-texts and another"
    rows = [(1, f"{many}; one, {few}!"), (2, f"{few}? {many}: two"), (2, None)]
    got = bwt.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), Windows(length=40, gram=10, of_bytes=True), least_words=20)
    assert {r.text for r in got.collect()} == {f"; one, {few}!", f"{few}? : two", None}


def test_texts_that_share_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    df = spark.createDataFrame([(1, f"{passage} one"), (2, "short"), (2, f"a longer start {passage} two"), (2, "short")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in debruijn.remove_repeats(df).collect()) == [(1, 0), (1, 0), (26, 0), (29, 25)]
    got = bwt.remove_repeats(df, Windows(length=40, gram=10, of_bytes=True))
    assert sorted(r.text for r in got.collect()) == ["a longer start two", "one", "short", "short"]


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert debruijn.remove_repeats(none).count() == 0 and bwt.remove_repeats(none).count() == 0
    twice = "one two three four five six seven eight nine ten " * 20
    df = spark.createDataFrame([(None, twice[:490]), (None, twice[:490]), (1, "a")], "doc_id long, text string")
    assert {r.n_removed for r in debruijn.remove_repeats(df).collect()} == {0}
