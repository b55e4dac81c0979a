"""Models learned from text: known values, held-out accuracy, odd rows.  All texts are made up."""

import itertools
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidings.llm import ctw, language, toxicity


def gram(text: bytes) -> int:
    return int.from_bytes(text, "big")


def text_scores(spark, rows):
    return {r.doc_id: r for r in ctw.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}


def test_context_tree_predicts_a_distribution(spark):
    counts = {gram(b"ababab" + bytes([x])): 0 for x in range(256)} | {gram(b"zzzzzz" + bytes([x])): 0 for x in range(256)}
    counts |= {gram(b"abababa"): 50, gram(b"abababb"): 20, gram(b"bababab"): 60, gram(b"xxabab\n"): 9, gram(b"rarerar"): 1}
    got = {r.gram: r.score for r in ctw.score_grams(spark.createDataFrame([*counts.items()], "gram long, n long")).collect()}
    assert got.keys() == counts.keys()
    for context in (b"ababab", b"zzzzzz"):
        assert math.isclose(sum(10 ** got[gram(context + bytes([x]))] for x in range(256)), 1, abs_tol=1e-9)
    assert 0 > got[gram(b"abababa")] > got[gram(b"abababb")] > got[gram(b"ababab\n")] > got[gram(b"abababz")]
    known, unknown, unseen = (text_scores(spark, [(1, "abab " * 50 + "abba " * 20, True), (2, x, False)])[2].score for x in ("abab", "abcb", "zzzz"))
    assert 0 > known > unknown > unseen


def test_one_gram_alone_has_the_kt_estimate(spark):
    (row,) = ctw.score_grams(spark.createDataFrame([(gram(b"bcdefga"), 3)], "gram long, n long")).collect()
    assert math.isclose(row.score, 8 * math.log10(3.5 / 4), rel_tol=1e-9)


def test_rare_contexts_count_in_a_large_corpus(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=4000)), True) for i in range(100)]
    got = text_scores(spark, [*rows, (900, "qxjzvk" * 2, True), (901, "qxjzvk", False), (902, "qjvxkz", False)])
    assert got[901].score > got[902].score + 3


def test_word_order_changes_the_score(spark):
    rows = [(1, "one two three four five " * 40, True), (2, "one two three four five", False), (3, "four one three two five", False)]
    got = text_scores(spark, rows)
    assert got[2].score > got[3].score + 1


def test_text_scores_match_their_definition(spark):
    rows = [(1, "The cat the CAT", True), (2, "the dog", True), (3, "a new\tcat", False), (4, "", False), (5, None, True), (6, " \n ", True)]
    got = {r.doc_id: r for r in ctw.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    n = {"the": 3, "cat": 2, "dog": 1, "\n": 4}
    total, words = 10, 4
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        assert got[i].n_tokens == len(tokens) and got[i].n_known == sum(t in n for t in tokens) and got[i].train_tokens == total
        assert math.isclose(got[i].base_score, sum(math.log10((n.get(t, 0) + 1) / (total + words + 1)) for t in tokens), abs_tol=1e-9)
        assert got[i].score < 0 and got[i].bits_per_byte > 0


def test_looking_up_texts_needs_memory_for_a_part_of_them():
    # 16 MB of text in one batch; eight bytes for each letter would take 128 MB.
    letters = random.Random(6).choices("abcdefgh ", k=8000)
    texts = ["".join(letters[i : i + 4000]) for i in range(4000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4000)), "learn": [True] * 4000, "text": texts})
    head = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    del texts
    tracemalloc.start()
    assert sum(len(part) for part in ctw.look_up(iter([batch]), head, 0)) == 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    parts = {"xx": ["tion", "the", "ing"], "yy": ["ción", "que", "los"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(12))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [("xx", "yy")[i % 3 == 0]]]
    langs, weights = language.learn(spark.createDataFrame([*rows, (900, None, "xx"), (901, "12", "zz")], "doc_id long, text string, lang string"))
    new = [(i, text(("xx", "yy")[i % 2]), None) for i in range(40)] + [(50, None, None), (51, " 12 !", None), (52, "", None)]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(new, "doc_id long, text string, lang string"), langs, weights).collect()}
    assert all(got[i].lang_pred == ("xx", "yy")[i % 2] and got[i].score > 0.5 for i in range(40))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (50, 51, 52))


def test_clauses_count_by_what_surrounds_an_insult():
    grammar = toxicity.Grammar()
    kinds = dict(zip(toxicity.KINDS, grammar.count("You idiot! He is not an idiot. They said idiot. Trash. I will kill you"), strict=True))
    assert kinds == {"suspect": 0, "insult": 1, "aimed insult": 1, "threat": 0, "aimed threat": 1, "negated": 1, "reported": 1}
    assert sum(grammar.count("skilled trashing")) == 1 and sum(grammar.count(None)) == 0
    clean, rude = grammar.score(np.array([grammar.count("A fine day."), grammar.count("You idiot, you moron.")], float))
    assert clean < 0.5 < rude


def expected_kind(symbols):
    attack = next((i for i, s in enumerate(symbols) if s in ("insult", "threat")), None)
    opening = next((s for s in symbols[:attack] if s in ("suspect", "negation", "report")), None)
    if attack is None:
        return "suspect" if opening == "suspect" else None
    if opening in ("negation", "report"):
        return {"negation": "negated", "report": "reported"}[opening]
    return ("aimed " if "target" in symbols else "") + ("threat" if "threat" in symbols else "insult")


def test_kind_of_every_short_clause():
    grammar = toxicity.Grammar()
    for length in range(6):
        for symbols in itertools.product(("suspect", "insult", "threat", "target", "negation", "report", "other"), repeat=length):
            kind = grammar.clause_kind(list(symbols))
            assert (kind if kind in toxicity.KINDS else None) == expected_kind(symbols), symbols


def test_odd_tables_are_scored(spark):
    grammar = toxicity.Grammar()
    rows = [(1, None), (2, ""), (3, "you idiot. " * 50_000), (3, "a fine day"), (None, "you idiot")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, sum(r.clauses)) for r in toxicity.clause_counts(df, grammar, "doc_id").collect())
    assert got == [(0, 1), (1, 0), (2, 0), (3, 0), (3, 50_000)]
    assert toxicity.clause_counts(df.limit(0), grammar, "doc_id").count() == 0 and toxicity.keep_clean(df.limit(0), grammar).count() == 0


def test_new_insults_are_learned_from_labels(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("abdegilnorst", k=6)) for _ in range(400)]
    documents, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=40)
        toxic = int(i % 4 == 0)
        if toxic:
            words[5], words[25] = "zorgon", "zorgonix"
        documents.append((i, " ".join(words)))
        labels.append((i, toxic))
    df = spark.createDataFrame(documents, "doc_id long, text string")
    grammar = toxicity.learn(df, spark.createDataFrame([*labels, (999, None)], "doc_id long, toxic int"))
    assert any("zorgon".startswith(s.strip()) or s.startswith("zorgon") for s in grammar.learned)
    kept = {r.doc_id for r in toxicity.keep_clean(df.withColumn("score", F.lit("x")), grammar).collect()}
    assert len(kept & {i for i, t in labels if not t}) > 290 and not kept & {i for i, t in labels if t}
    assert toxicity.learn(df, spark.createDataFrame([], "doc_id long, toxic int")).learned == {}
