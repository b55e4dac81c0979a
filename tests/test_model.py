import collections
import math

import pytest

from tidings.operators import bigram
from tidings.plans import titlemodel


def test_fit_law_and_distributions(spark, tiny_dir):
    model = titlemodel.fit_bigram_title_model(spark, tiny_dir).collect()
    assert all(r.prev != "</s>" and r.token != "<s>" for r in model)
    dist = titlemodel.next_token_distribution(spark, tiny_dir).collect()
    sums = collections.defaultdict(float)
    for r in dist:
        sums[r.prev] += r.prob
    assert all(abs(v - 1) < 1e-9 for v in sums.values())
    for table in (titlemodel.top_k_successors(spark, tiny_dir).collect(),):
        per = collections.defaultdict(list)
        for r in table:
            per[r.prev].append(r)
        assert all(len(v) <= 5 and abs(sum(x.prob_k for x in v) - 1) < 1e-9 for v in per.values())
    temp = collections.defaultdict(float)
    for r in titlemodel.temperature_successors(spark, tiny_dir).collect():
        temp[r.prev] += r.prob_t
    assert all(abs(v - 1) < 1e-9 for v in temp.values())


def test_nucleus_example(spark):
    dist = spark.createDataFrame([("p", t, pr, rk) for t, pr, rk in
                                  [("a", 0.5, 1), ("b", 0.25, 2), ("c", 0.125, 3), ("d", 0.125, 4)]],
                                 "prev string, token string, prob double, rank long")
    kept = bigram.nucleus_successors(dist, 0.75).collect()
    assert sorted(r.token for r in kept) == ["a", "b", "c"]
    assert sum(r.prob_p for r in kept) == pytest.approx(1.0)


def test_top_one_is_greedy(spark, tiny_dir):
    dist = titlemodel.next_token_distribution(spark, tiny_dir)
    top1 = {r.prev: r.token for r in bigram.top_k_successors(dist, 1).collect()}
    best = {}
    for r in dist.collect():
        if r.prev not in best or (-r.prob, r.token) < (-best[r.prev][0], best[r.prev][1]):
            best[r.prev] = (r.prob, r.token)
    assert top1 == {k: v[1] for k, v in best.items()}


def test_perplexity_counts_every_position(spark, tiny_dir):
    import duckdb

    rows = titlemodel.title_perplexity_by_domain(spark, tiny_dir).collect()
    n = sum(r.n_tokens for r in rows)
    pairs = sum(r.n for r in titlemodel.fit_bigram_title_model(spark, tiny_dir).collect())
    assert n == pairs
    assert all(r.perplexity == pytest.approx(math.exp(r.mean_nll)) for r in rows)
    assert duckdb.sql(f"select count(*) from '{tiny_dir}/news_articles.parquet'").fetchall()[0][0] > 0
