"""ROUGE-1, ROUGE-2 and ROUGE-L as Column expressions.

Inputs are token arrays (see :func:`tidings.functions.text.word_tokens`).
N-gram overlap uses clipped counts (Lin, 2004): for every n-gram shared by
prediction and reference, the smaller of its two counts.  The n-gram parts
are built-in higher-order functions, so they stay in the JVM.  ROUGE-L needs
the longest common subsequence, which no built-in computes in less than
quadratic array copies; it runs in one Arrow-batched pandas UDF using the
bit-parallel LCS recurrence (one big-integer step per prediction token).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by a space (tokens never contain spaces)."""
    t = _col(tokens)
    pairs = F.transform(
        F.slice(t, 1, F.size(t) - 1),
        lambda x, i: F.concat(x, F.lit(" "), F.element_at(t, i + 2)),
    )
    return F.when(t.isNull(), F.lit(None)).when(F.size(t) < 2, F.array().cast("array<string>")).otherwise(pairs)


def clipped_overlap(pred, ref) -> Column:
    """Sum over shared n-grams of min(count in pred, count in ref)."""
    p, r = _col(pred), _col(ref)
    return F.aggregate(
        F.array_intersect(p, r),
        F.lit(0).cast("long"),
        lambda acc, g: acc
        + F.least(F.size(F.filter(p, lambda x: x == g)), F.size(F.filter(r, lambda x: x == g))).cast("long"),
    )


def distinct_overlap(pred, ref) -> Column:
    """Shared distinct n-grams, for ``counting="distinct"``."""
    return F.size(F.array_intersect(_col(pred), _col(ref))).cast("long")


def prf(overlap, n_pred, n_ref) -> tuple[Column, Column, Column]:
    """Precision, recall and F1; each is 0 when its denominator is 0."""
    o = _col(overlap).cast("double")
    p = F.when(_col(n_pred) > 0, o / _col(n_pred)).otherwise(F.lit(0.0))
    r = F.when(_col(n_ref) > 0, o / _col(n_ref)).otherwise(F.lit(0.0))
    f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return p, r, f


def lcs_length_py(a, b) -> int:
    """Length of the longest common subsequence of two token sequences.

    Bit-parallel form (Allison and Dix, 1986; Hyyro, 2004): bit i of ``v``
    tracks one DP column of ``b``; each token of ``a`` costs a few
    big-integer operations, so titles of any length stay cheap.
    """
    if a is None or b is None:
        return 0
    m = len(b)
    if m == 0 or len(a) == 0:
        return 0
    masks: dict = {}
    for i, tok in enumerate(b):
        masks[tok] = masks.get(tok, 0) | (1 << i)
    full = (1 << m) - 1
    v = full
    for tok in a:
        match = masks.get(tok)
        if match:
            u = v & match
            v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


@F.pandas_udf(T.LongType())
def lcs_length(pred: pd.Series, ref: pd.Series) -> pd.Series:
    """Vectorised LCS length for two token-array columns."""
    return pd.Series([lcs_length_py(a, b) for a, b in zip(pred, ref)], dtype="int64")


def _bigrams_sql(t: str) -> str:
    return (f"CASE WHEN size({t}) < 2 THEN CAST(array() AS array<string>) ELSE "
            f"transform(slice({t}, 1, size({t}) - 1), (x, i) -> concat(x, ' ', element_at({t}, i + 2))) END")


def _clipped_overlap_sql(p: str, r: str) -> str:
    return (f"aggregate(array_intersect({p}, {r}), 0L, (acc, g) -> acc + "
            f"least(size(filter({p}, x -> x = g)), size(filter({r}, x -> x = g))))")


def add_rouge(df: DataFrame, pred_tokens: str, ref_tokens: str, counting: str = "clipped",
              keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``rouge_{1,2,l}_{p,r,f}`` for two token-array columns of ``df``.

    Null token arrays count as empty.  The statistics are built in stages
    (n-grams, then overlaps and sizes, then P/R, then F) so each overlap is
    evaluated once per row: Spark keeps a non-trivial column that later
    expressions reference several times as its own projection instead of
    inlining it into each use.  ``keep`` lists the input columns to carry
    (default: all).  The stages are SQL expressions, which keeps plan
    construction to a few calls however many statistics there are.
    """
    keep = [f"`{c}`" for c in (df.columns if keep is None else keep)]
    grams = df.selectExpr(
        *keep,
        f"coalesce(`{pred_tokens}`, CAST(array() AS array<string>)) AS _p1",
        f"coalesce(`{ref_tokens}`, CAST(array() AS array<string>)) AS _r1",
    ).selectExpr(*keep, "_p1", "_r1", f"{_bigrams_sql('_p1')} AS _p2", f"{_bigrams_sql('_r1')} AS _r2")
    if counting == "clipped":
        o1, o2 = _clipped_overlap_sql("_p1", "_r1"), _clipped_overlap_sql("_p2", "_r2")
        sizes = {c: f"size({c})" for c in ("_p1", "_r1", "_p2", "_r2")}
    else:
        o1, o2 = "size(array_intersect(_p1, _r1))", "size(array_intersect(_p2, _r2))"
        sizes = {c: f"size(array_distinct({c}))" for c in ("_p1", "_r1", "_p2", "_r2")}
    counted = grams.select(
        *keep,
        F.expr(o1).alias("_o1"), F.expr(sizes["_p1"]).alias("_np1"), F.expr(sizes["_r1"]).alias("_nr1"),
        F.expr(o2).alias("_o2"), F.expr(sizes["_p2"]).alias("_np2"), F.expr(sizes["_r2"]).alias("_nr2"),
        lcs_length("_p1", "_r1").alias("_ol"), F.expr("size(_p1)").alias("_npl"), F.expr("size(_r1)").alias("_nrl"),
    )
    ns = ("1", "2", "l")
    pr = counted.selectExpr(
        *keep,
        *[f"CASE WHEN _np{n} > 0 THEN CAST(_o{n} AS double) / _np{n} ELSE 0.0D END AS rouge_{n}_p" for n in ns],
        *[f"CASE WHEN _nr{n} > 0 THEN CAST(_o{n} AS double) / _nr{n} ELSE 0.0D END AS rouge_{n}_r" for n in ns],
    )
    f1 = ("CASE WHEN rouge_{n}_p + rouge_{n}_r > 0 THEN 2 * rouge_{n}_p * rouge_{n}_r / "
          "(rouge_{n}_p + rouge_{n}_r) ELSE 0.0D END AS rouge_{n}_f")
    return pr.selectExpr(*keep, *[c for n in ns for c in (f"rouge_{n}_p", f"rouge_{n}_r", f1.format(n=n))])


ROUGE_COLUMNS = [f"rouge_{n}_{s}" for n in ("1", "2", "l") for s in ("p", "r", "f")]
F_COLUMNS = ["rouge_1_f", "rouge_2_f", "rouge_l_f"]
