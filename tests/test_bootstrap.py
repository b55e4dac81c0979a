import random
import statistics

import pytest

from tidings.operators import scoring


def _scored(spark, rows):
    return spark.createDataFrame(rows, "run_id string, id string, rouge_l_f double")


def test_bootstrap_interval_laws(spark):
    rng = random.Random(3)
    wide = [("wide", str(i), rng.random()) for i in range(400)]
    flat = [("flat", str(i), 0.25) for i in range(30)]
    single = [("single", "7", 0.6)]
    df = _scored(spark, wide + flat + single)
    got = {r.run_id: r for r in scoring.bootstrap_rouge_interval(df).collect()}

    for run, rows in (("wide", wide), ("flat", flat), ("single", single)):
        vals = [v for _, _, v in rows]
        assert got[run].n_pairs == len(vals)
        assert got[run].mean_rouge_l_f == pytest.approx(statistics.fmean(vals))
        assert got[run].ci_low <= got[run].mean_rouge_l_f + 1e-12 <= got[run].ci_high + 2e-12
        assert got[run].n_resamples == 200 and got[run].level == 0.95

    assert got["flat"].ci_low == pytest.approx(0.25) and got["flat"].ci_high == pytest.approx(0.25)
    assert got["single"].ci_low == pytest.approx(0.6) and got["single"].ci_high == pytest.approx(0.6)

    # Width close to the normal-theory 95% interval of a mean.
    vals = [v for _, _, v in wide]
    expected = 2 * 1.96 * statistics.stdev(vals) / len(vals) ** 0.5
    assert 0.7 * expected < got["wide"].ci_high - got["wide"].ci_low < 1.3 * expected


def test_bootstrap_ignores_partitioning(spark):
    rows = [(f"r{i % 3}", str(i), (i * 37 % 101) / 101) for i in range(300)]
    df = _scored(spark, rows)
    a = sorted(scoring.bootstrap_rouge_interval(df.repartition(1)).collect())
    b = sorted(scoring.bootstrap_rouge_interval(df.repartition(7, "id")).collect())
    # Same draws and replicates; only the summation order of doubles differs.
    assert [(r.run_id, r.n_pairs) for r in a] == [(r.run_id, r.n_pairs) for r in b]
    for x, y in zip(a, b):
        for c in ("mean_rouge_l_f", "ci_low", "ci_high"):
            assert getattr(x, c) == pytest.approx(getattr(y, c), abs=1e-12)
