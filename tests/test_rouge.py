import collections
import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.functions.rouge import add_rouge, lcs_length_py
from tidings.functions.text import word_tokens
from tidings.operators import scoring
from tidings.plans import evaluation
from tidings.sources import tables as tb

PATTERN = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def tokens(s):
    return PATTERN.findall(s.lower())


def ngrams(t, n):
    return collections.Counter(tuple(t[i : i + n]) for i in range(len(t) - n + 1))


def prf(o, a, b):
    p = o / a if a else 0.0
    r = o / b if b else 0.0
    return p, r, (2 * p * r / (p + r) if p + r else 0.0)


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def brute(pred, ref):
    a, b = tokens(pred), tokens(ref)
    out = []
    for n in (1, 2):
        ca, cb = ngrams(a, n), ngrams(b, n)
        out += prf(sum((ca & cb).values()), sum(ca.values()), sum(cb.values()))
    out += prf(lcs_dp(a, b), len(a), len(b))
    return out


FIXTURE = [
    ("a b c", "a b c", (1, 1, 1)),
    ("a b c", "c b a", (1, 0, 0.333333)),
    ("a a a b", "a b b", (0.571429, 0.4, 0.571429)),
    ("x", "y", (0, 0, 0)),
    ("a", "a", (1, 0, 1)),
    ("台灣新聞", "台灣今日新聞", (0.8, 0.5, 0.8)),
    ("", "a b", (0, 0, 0)),
]


def score(spark, pairs):
    df = spark.createDataFrame(pairs, "pred string, ref string")
    tok = df.select("pred", "ref", word_tokens("pred").alias("pt"), word_tokens("ref").alias("rt"))
    return add_rouge(tok, "pt", "rt", keep=("pred", "ref")).collect()


def test_fixture_f_scores(spark):
    rows = score(spark, [(p, r) for p, r, _ in FIXTURE])
    got = {(r.pred, r.ref): (r.rouge_1_f, r.rouge_2_f, r.rouge_l_f) for r in rows}
    for p, r, want in FIXTURE:
        assert got[(p, r)] == pytest.approx(want, abs=1e-6)
    means = [sum(v[i] for v in got.values()) / 7 for i in range(3)]
    assert means == pytest.approx([0.624490, 0.271429, 0.529252], abs=1e-6)


def test_distinct_counting(spark):
    df = spark.createDataFrame([("a a a b", "a b b")], "pred string, ref string")
    tok = df.select(word_tokens("pred").alias("pt"), word_tokens("ref").alias("rt"))
    assert add_rouge(tok, "pt", "rt", counting="distinct").first().rouge_1_f == pytest.approx(1.0)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abcde"), max_size=30), st.lists(st.sampled_from("abcde"), max_size=30))
def test_bit_parallel_lcs_matches_dp(a, b):
    assert lcs_length_py(a, b) == lcs_dp(a, b)


def test_random_pairs_match_brute_force(spark):
    rng = random.Random(7)
    words = ["a", "b", "c", "台", "灣", "x1", "Y"]
    pairs = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), " ".join(rng.choices(words, k=rng.randint(0, 12))))
             for _ in range(300)]
    for r in score(spark, pairs):
        want = brute(r.pred, r.ref)
        got = [r.rouge_1_p, r.rouge_1_r, r.rouge_1_f, r.rouge_2_p, r.rouge_2_r, r.rouge_2_f,
               r.rouge_l_p, r.rouge_l_r, r.rouge_l_f]
        assert got == pytest.approx(want, abs=1e-12)
        assert 0 <= r.rouge_l_f <= r.rouge_1_f + 1e-12


def test_score_submission_matches_brute_force(spark, small_dir):
    import duckdb

    res = {r.run_id: r for r in scoring.score_submission(tb.articles(spark, small_dir),
                                                          tb.predictions(spark, small_dir)).collect()}
    refs = {}
    for _, i, title in duckdb.sql(f"select line_id, id, title from '{small_dir}/news_articles.parquet' "
                                  "where id is not null and title is not null order by line_id").fetchall():
        refs[i] = title.strip() + "\n"
    preds = collections.defaultdict(dict)
    for _, run, i, title in duckdb.sql(f"select pred_id, run_id, id, title from '{small_dir}/title_predictions.parquet' "
                                       "where id is not null order by pred_id").fetchall():
        preds[run][i] = "" if title is None else title.strip() + "\n"
    assert set(res) == set(preds)
    for run, by_id in preds.items():
        rows = [brute(p, refs[i]) for i, p in by_id.items() if i in refs]
        means = [sum(c) / len(c) for c in zip(*rows)]
        r = res[run]
        assert r.n_pairs == len(rows)
        assert [r.rouge_1_p, r.rouge_1_r, r.rouge_1_f, r.rouge_2_p, r.rouge_2_r, r.rouge_2_f,
                r.rouge_l_p, r.rouge_l_r, r.rouge_l_f] == pytest.approx(means, abs=1e-9)


def test_lead_baseline_is_the_lead(spark, tiny_dir):
    import duckdb

    got = {r.source_domain: r for r in scoring.lead_baseline_rouge(tb.articles(spark, tiny_dir)).collect()}
    rows = duckdb.sql(f"select source_domain, title, maintext from '{tiny_dir}/news_articles.parquet' "
                      "where title is not null and maintext is not null").fetchall()
    groups = collections.defaultdict(list)
    for dom, title, body in rows:
        a, b = tokens(body)[:16], tokens(title)[:64]
        groups[dom].append(brute(" ".join(a), " ".join(b)))
    for dom, vals in groups.items():
        assert got[dom].n_pairs == len(vals)
        assert got[dom].rouge_l_f == pytest.approx(sum(v[8] for v in vals) / len(vals), abs=1e-9)


def test_pairwise_run_wins_matches_brute_force(spark, small_dir):
    from collections import defaultdict

    scores = defaultdict(dict)
    for r in evaluation.rouge_pair_scores(spark, small_dir).collect():
        scores[r.id][r.run_id] = r.rouge_l_f
    want = defaultdict(lambda: [0, 0, 0, 0])
    for per_run in scores.values():
        for a, fa in per_run.items():
            for b, fb in per_run.items():
                if a != b:
                    w = want[(a, b)]
                    w[0] += 1
                    w[1 if fa - fb > 1e-12 else 2 if fb - fa > 1e-12 else 3] += 1
    got = {(r.run_a, r.run_b): [r.n_shared, r.wins, r.losses, r.ties]
           for r in evaluation.pairwise_run_wins(spark, small_dir).collect()}
    assert got == dict(want)


def test_score_report_json_restates_the_means(spark, small_dir):
    import json

    means = {r.run_id: r for r in evaluation.score_submission(spark, small_dir).collect()}
    reports = {r.run_id: json.loads(r.report) for r in evaluation.score_submission_report(spark, small_dir).collect()}
    assert set(reports) == set(means)
    for run, rep in reports.items():
        assert list(rep) == ["rouge-1", "rouge-2", "rouge-l"]
        for n in ("1", "2", "l"):
            assert list(rep[f"rouge-{n}"]) == ["p", "r", "f"]
            for s in ("p", "r", "f"):
                assert rep[f"rouge-{n}"][s] == pytest.approx(getattr(means[run], f"rouge_{n}_{s}"))


def test_quality_curve_scores_only_its_own_runs(spark, monkeypatch):
    corpus = spark.createDataFrame([(1, "a", "x y z"), (2, "b", "p q"), (3, None, "n"), (4, "c", None)], "line_id long, id string, title string")
    titles = [("five", "a", "x y"), ("five", "a", "x z"), ("five", "b", None), ("late", "a", "x y z"), ("late", None, "q"), ("one", "a", "x"), (None, "a", "x"), ("lost", "b", "p")]
    preds = spark.createDataFrame([(k, *t) for k, t in enumerate(titles)], "pred_id long, run_id string, id string, title string")
    beam = [("five", 1, 5), ("five", 1, 5), ("late", 2, 5), ("one", 2, 1), (None, 3, 5), ("idle", 4, 5)]
    runs = spark.createDataFrame([(r, "seq2seq", "beam", n, e) for r, e, n in beam], "run_id string, family string, strategy string, num_beams int, checkpoint_epoch int")
    for name, table in (("articles", corpus), ("predictions", preds), ("decode_runs", runs)):
        monkeypatch.setattr(tb, name, lambda spark, data_dir, table=table: table)
    got = evaluation.checkpoint_quality_curve(spark, "")
    want = scoring.checkpoint_quality_curve(scoring.rouge_summary_scaled(corpus, preds), runs)
    assert sorted(got.collect()) == sorted(want.collect()) and [r.checkpoint_epoch for r in got.collect()] == [1, 2]
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
