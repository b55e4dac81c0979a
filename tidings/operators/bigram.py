"""The count-based title model: bigram counts over title word tokens.

Fitting is one pass: every title becomes ``<s> tokens </s>``, adjacent
pairs are exploded and counted with a partial+final aggregate, so a hot
pair (``<s>`` followed by a common first word) is combined map-side.
Probabilities, ranks and temperatures come from totals of each context and
bucketed ranks, so the start of titles, which has one successor for each
distinct first word, is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import word_tokens
from tidings.operators.ranking import global_rank

BOS, EOS = "<s>", "</s>"


def title_sequence(title: Column) -> Column:
    """``[<s>] + word tokens + [</s>]``."""
    return F.concat(F.array(F.lit(BOS)), word_tokens(title), F.array(F.lit(EOS)))


def bigram_pairs(seq: Column) -> Column:
    """Array of (prev, token) structs of adjacent elements."""
    n = F.size(seq)
    return F.arrays_zip(F.slice(seq, 1, n - 1).alias("prev"), F.slice(seq, 2, n - 1).alias("token"))


def fit_bigram_model(pairs: DataFrame, title: str = "title") -> DataFrame:
    """One row per adjacent (prev, token) pair of the titles, with its count ``n``."""
    exploded = pairs.select(F.explode(bigram_pairs(title_sequence(F.col(title)))).alias("_p"))
    return exploded.groupBy(F.col("_p.prev").alias("prev"), F.col("_p.token").alias("token")).agg(
        F.count(F.lit(1)).alias("n")
    )


def next_token_distribution(model: DataFrame, keep_counts: bool = False) -> DataFrame:
    """``prob = n / n(prev)`` and rank by n descending, then token.

    With ``keep_counts`` the count columns ``n`` and ``n_prev`` stay, so
    later steps can sum masses exactly in integers.
    """
    totals = model.groupBy("prev").agg(F.sum("n").alias("n_prev"))
    # All first words of titles share one context, so ranks inside a context are
    # taken in buckets, ordered like (count, token), not in one window for each.
    counts = model.select("prev", "token", "n", (-F.col("n")).alias("_less"))
    bucket = F.struct("_less", F.substring("token", 1, 2).alias("start"))
    ranked = global_rank(counts, ["_less", "token"], bucket, ["prev"], rank_col="_at", broadcast_offsets=False)
    out = ranked.join(totals, "prev").select(
        "prev", "token", "n", "n_prev", (F.col("_at") + 1).cast("long").alias("rank"), (F.col("n") / F.col("n_prev")).alias("prob")
    )
    cols = ["prev", "token", "prob", "rank"] + (["n", "n_prev"] if keep_counts else [])
    return out.select(*cols)


def top_k_successors(dist: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most probable successors per context, renormalised."""
    return _renormalised(dist.where(F.col("rank") <= k), ["rank"], "prob_k")


def _renormalised(kept: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``prob`` divided by its sum per context, as ``name``.

    Sums come from an aggregate, combined map-side, so a context with very many
    successors is no single task."""
    totals = kept.groupBy("prev").agg(F.sum("prob").alias("_total"))
    return kept.join(totals, "prev").select("prev", "token", *columns, (F.col("prob") / F.col("_total")).alias(name))


def nucleus_successors(dist: DataFrame, p: float = 0.9) -> DataFrame:
    """Per context, the smallest top set whose mass exceeds ``p``, renormalised.

    A token is kept when the mass ranked before it is at most ``p``.  When
    ``dist`` carries counts (``n``, ``n_prev``) the mass is summed exactly
    in integers and divided once, so the cut at ``p`` does not depend on
    the order of floating-point additions.

    Tokens of a context with the same count form a level.  The mass before a
    token is that of the higher levels, plus the ranks between it and the start
    of its own level times the level's count.  So only levels are summed in
    order: even the start of titles, which any word may follow, has few.
    """
    exact = "n" in dist.columns and "n_prev" in dist.columns
    weight = "n" if exact else "prob"
    levels = dist.groupBy("prev", weight).agg(F.min("rank").alias("_first"), F.sum(weight).alias("_mass"))
    higher = Window.partitionBy("prev").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("prev", weight, "_first", F.coalesce(F.sum("_mass").over(higher), F.lit(0)).alias("_higher"))
    before = F.col("_higher") + (F.col("rank") - F.col("_first")) * F.col(weight)
    placed = dist.join(levels, ["prev", weight]).withColumn("cum_before", before / F.col("n_prev") if exact else before)
    return _renormalised(placed.where(F.col("cum_before") <= p), ["rank", "cum_before"], "prob_p")


def temperature_successors(dist: DataFrame, t: float = 0.7) -> DataFrame:
    """``prob^(1/t)`` renormalised per context."""
    scaled = dist.select("prev", "token", F.pow(F.col("prob"), F.lit(1.0 / t)).alias("_scaled"))
    totals = scaled.groupBy("prev").agg(F.sum("_scaled").alias("_total"))
    return scaled.join(totals, "prev").select("prev", "token", (F.col("_scaled") / F.col("_total")).alias("prob_t"))


def title_perplexity(pairs: DataFrame, model: DataFrame, by: str = "source_domain") -> DataFrame:
    """Add-one smoothed bigram perplexity of gold titles, per ``by`` group.

    ``P(w | prev) = (n(prev, w) + 1) / (n(prev) + V)`` with ``V`` the
    distinct tokens of the model.  Occurrences are pre-aggregated per
    (group, prev, token) before they meet the model, so the join carries
    distinct pairs, not every title position.
    """
    v = model.select(F.countDistinct("token")).scalar()
    prev_totals = model.groupBy("prev").agg(F.sum("n").alias("n_prev"))
    occ = (
        pairs.select(by, F.explode(bigram_pairs(title_sequence(F.col("title")))).alias("_p"))
        .groupBy(by, F.col("_p.prev").alias("prev"), F.col("_p.token").alias("token"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    joined = occ.join(model.select("prev", "token", "n"), ["prev", "token"], "left").join(
        prev_totals, "prev", "left"
    )
    nll = -F.log((F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("n_prev", F.lit(0)) + v))
    agg = joined.groupBy(by).agg(F.sum("_c").alias("n_tokens"), F.sum(F.col("_c") * nll).alias("_nll"))
    return agg.select(
        by,
        F.col("n_tokens").cast("long"),
        (F.col("_nll") / F.col("n_tokens")).alias("mean_nll"),
        F.exp(F.col("_nll") / F.col("n_tokens")).alias("perplexity"),
    )
