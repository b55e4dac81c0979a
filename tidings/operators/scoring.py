"""ROUGE scoring of predicted titles against reference titles.

Plan shape: references and predictions are each reduced to one row per key
(see :mod:`tidings.operators.dedupe`) and tokenised on their own side, so a
reference is segmented once however many runs predict it.  The two sides
meet in one equi-join on ``id``; every score is a projection over the joined
row and every corpus figure a partial+final ``groupBy`` aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.rouge import F_COLUMNS, ROUGE_COLUMNS, add_rouge
from tidings.functions.text import strip, word_tokens
from tidings.operators.dedupe import dedupe_predictions, latest_by_key, reference_titles
from tidings.session import ensure_checkpoint_dir, work_partitions


def score_pairs(pairs: DataFrame, pred: str = "prediction", ref: str = "reference", counting: str = "clipped") -> DataFrame:
    """Add the nine ROUGE columns for text columns ``pred`` and ``ref``.

    A null text counts as empty, so its pair scores 0.  Scoring is CPU-bound
    per row, so the pairs are first spread over ``work_partitions`` tasks
    (adaptive execution would otherwise fold a small join output into one).
    """
    pairs = pairs.repartition(work_partitions(pairs.sparkSession))
    tok = pairs.withColumn("_pt", word_tokens(F.coalesce(F.col(pred), F.lit("")))).withColumn(
        "_rt", word_tokens(F.coalesce(F.col(ref), F.lit("")))
    )
    return add_rouge(tok, "_pt", "_rt", counting, keep=tuple(pairs.columns))


def prediction_pairs(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Each run's deduplicated prediction beside the reference for the same id.

    Only ids in the reference table are kept; a null predicted title is an
    empty prediction.  Columns: run_id, id, reference, prediction.
    """
    refs = reference_titles(corpus).select("id", F.col("title").alias("reference"))
    latest = dedupe_predictions(preds).select(
        "run_id", "id", F.coalesce(F.col("title"), F.lit("")).alias("prediction")
    )
    return latest.join(refs, "id").select("run_id", "id", "reference", "prediction")


def rouge_pair_scores(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """ROUGE-1/2/L precision, recall and F for every (run, predicted reference id)."""
    scored = score_pairs(prediction_pairs(corpus, preds))
    return scored.select("run_id", "id", *ROUGE_COLUMNS)


def complete_pairs(references: DataFrame, predictions: DataFrame) -> DataFrame:
    """``(id, reference, prediction)`` for every id of ``references(id, title)``.

    ``predictions(id, title)`` may hold further ids, which are ignored; a null
    title is an empty prediction.  The query fails, naming the id, if a
    reference has no prediction: a submission that leaves out articles would
    otherwise score better for it."""
    found = predictions.select("id", F.coalesce("title", F.lit("")).alias("prediction"))
    missing = F.raise_error(F.concat(F.lit("no prediction for id "), "id")).cast("string")
    return references.join(found, "id", "left").select("id", F.col("title").alias("reference"), F.coalesce("prediction", missing).alias("prediction"))


def corpus_means(scored: DataFrame, by: Sequence[str] = ("run_id",), columns: Sequence[str] = ROUGE_COLUMNS) -> DataFrame:
    """Unweighted means of per-pair scores, with ``n_pairs``, grouped by ``by``."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_pairs"), *[F.avg(c).alias(c) for c in columns]
    )


def score_submission(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Corpus-mean ROUGE per run, unscaled: the scorer's figures."""
    return corpus_means(rouge_pair_scores(corpus, preds))


def submission_report(scores: DataFrame) -> DataFrame:
    """The scorer's nested JSON per run: keys rouge-1, rouge-2, rouge-l, each p, r, f."""
    def block(n: str) -> Column:
        return F.struct(*[F.col(f"rouge_{n}_{s}").alias(s) for s in ("p", "r", "f")])

    report = F.to_json(F.struct(block("1").alias("rouge-1"), block("2").alias("rouge-2"), block("l").alias("rouge-l")))
    return scores.select("run_id", report.alias("report"))


def scale_summary(means: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """The three mean F-scores ×100, their average, and the average as 2-decimal text."""
    scaled = [(F.col(c) * 100).alias(c) for c in F_COLUMNS]
    out = means.select(*by, *[c for c in means.columns if c == "n_pairs"], *scaled)
    avg = (F.col("rouge_1_f") + F.col("rouge_2_f") + F.col("rouge_l_f")) / 3
    return out.withColumn("avg_rouge_f", avg).withColumn("avg_display", F.format_string("%.2f", F.col("avg_rouge_f")))


def rouge_summary_scaled(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Per run: ROUGE F-scores ×100 and their mean, as the learning-curve tables show."""
    means = corpus_means(rouge_pair_scores(corpus, preds), columns=F_COLUMNS)
    return scale_summary(means)


def nonempty_pair_rouge(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Validation-style corpus ROUGE that skips pairs with an empty side.

    Every run with pairs gets a row; its means are null when no pair is kept.
    """
    pairs = prediction_pairs(corpus, preds)
    kept = (F.length(strip("prediction")) > 0) & (F.length(strip("reference")) > 0)
    scored = score_pairs(pairs.withColumn("_kept", kept))
    return scored.groupBy("run_id").agg(
        F.count(F.when(F.col("_kept"), 1)).alias("n_pairs"),
        *[F.avg(F.when(F.col("_kept"), F.col(c))).alias(c) for c in F_COLUMNS],
    )


def rouge_by_domain(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Each run's corpus ROUGE F per publishing site of the scored articles.

    The site is the current article's (greatest line_id for the id).
    """
    sites = latest_by_key(corpus.where(F.col("id").isNotNull()), ["id"], "line_id", ["source_domain"])
    scored = rouge_pair_scores(corpus, preds).join(sites, "id", "left")
    return corpus_means(scored, ("run_id", "source_domain"), F_COLUMNS)


LENGTH_BUCKETS = [(0, 0, "0"), (1, 8, "1-8"), (9, 16, "9-16"), (17, 32, "17-32"), (33, 64, "33-64")]


def length_bucket(n: Column) -> Column:
    """Bucket label for a token count: 0, 1-8, 9-16, 17-32, 33-64, 65+."""
    expr = F.lit("65+")
    for lo, hi, label in reversed(LENGTH_BUCKETS):
        expr = F.when((n >= lo) & (n <= hi), F.lit(label)).otherwise(expr)
    return expr


def rouge_by_title_length(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Each run's mean ROUGE F by reference-title length bucket (in tokens)."""
    scored = score_pairs(prediction_pairs(corpus, preds))
    # The length is its own projection: each bucket test reads it, and tests
    # inside ``when`` branches are not shared by subexpression elimination.
    sized = scored.withColumn("_ref_len", F.size(word_tokens("reference")))
    bucketed = sized.withColumn("bucket", length_bucket(F.col("_ref_len"))).drop("_ref_len")
    return corpus_means(bucketed, ("run_id", "bucket"), F_COLUMNS)


def lead_baseline_rouge(corpus: DataFrame, lead: int = 16, ref_limit: int = 64) -> DataFrame:
    """ROUGE of an article's first ``lead`` tokens against its title's first ``ref_limit``.

    Every line with a title and a body counts, repeated ids included.  One
    row per source site (null is its own group).
    """
    rows = corpus.where(F.col("title").isNotNull() & F.col("maintext").isNotNull())
    toks = rows.select(
        "source_domain",
        F.slice(word_tokens("maintext"), 1, lead).alias("_pt"),
        F.slice(word_tokens("title"), 1, ref_limit).alias("_rt"),
    )
    scored = add_rouge(toks, "_pt", "_rt", keep=("source_domain",))
    return corpus_means(scored, ("source_domain",), F_COLUMNS)


def compare_strategies(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank decoding runs by scaled mean ROUGE F (1 + runs strictly better).

    ``summary`` is :func:`rouge_summary_scaled` output; runs missing from
    ``runs`` are left out.  The window spans the per-run table, one row per
    run, never the corpus.
    """
    joined = summary.join(runs.select("run_id", "strategy", "num_beams"), "run_id")
    w = Window.orderBy(F.col("avg_rouge_f").desc())
    return joined.select(
        "run_id", "strategy", "num_beams", "n_pairs", "avg_rouge_f", F.rank().over(w).cast("int").alias("rank")
    )


def five_beam_runs(runs: DataFrame) -> DataFrame:
    """``run_id`` and ``checkpoint_epoch`` of 5-beam seq2seq runs."""
    return runs.where(
        (F.col("family") == "seq2seq") & (F.col("strategy") == "beam") & (F.col("num_beams") == 5)
    ).select("run_id", "checkpoint_epoch")


def five_beam_checkpoints(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Scores of 5-beam seq2seq runs, one run per checkpoint epoch (smallest run_id)."""
    joined = summary.join(five_beam_runs(runs), "run_id")
    w = Window.partitionBy("checkpoint_epoch").orderBy("run_id")
    return joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_checkpoint(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Flag the checkpoint epoch whose 5-beam titles score best (ties: smaller epoch)."""
    per_epoch = five_beam_checkpoints(summary, runs)
    w = Window.orderBy(F.col("avg_rouge_f").desc(), F.col("checkpoint_epoch").asc())
    return per_epoch.select(
        "checkpoint_epoch", "run_id", "avg_rouge_f", "rouge_l_f", (F.row_number().over(w) == 1).alias("is_best")
    )


def checkpoint_quality_curve(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Scaled ROUGE of 5-beam checkpoints over epochs, with the change from the previous epoch."""
    per_epoch = five_beam_checkpoints(summary, runs)
    w = Window.orderBy("checkpoint_epoch")
    return per_epoch.select(
        "checkpoint_epoch", "n_pairs", "rouge_1_f", "rouge_2_f", "rouge_l_f", "avg_rouge_f",
        (F.col("avg_rouge_f") - F.lag("avg_rouge_f").over(w)).alias("delta_avg"),
    )


def align_predictions(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Every reference beside each run's prediction, flagging ids a run missed.

    One row per (run in the predictions, reference id).  The run list is a
    small dimension (one entry per decoding run); it is computed once as a
    scalar subquery and exploded into each reference, then predictions join
    on (run_id, id).
    """
    refs = reference_titles(corpus).select("id", F.col("title").alias("reference"))
    run_list = preds.select(F.sort_array(F.collect_set("run_id"))).scalar()
    grid = refs.select(F.explode(run_list).alias("run_id"), "id", "reference")
    latest = dedupe_predictions(preds).select(
        "run_id", "id", F.col("title").alias("prediction"), F.lit(True).alias("_has")
    )
    out = grid.join(latest, ["run_id", "id"], "left")
    return out.select("run_id", "id", "reference", "prediction", F.col("_has").isNull().alias("missing"))


def prediction_coverage(corpus: DataFrame, preds: DataFrame) -> DataFrame:
    """Per run: references predicted and missed, unknown ids, repeated and id-less lines."""
    refs = reference_titles(corpus).select("id", F.lit(True).alias("_ref"))
    n_refs = refs.select(F.count(F.lit(1))).scalar()
    per_id = preds.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_id.join(refs, "id", "left")
    has_id = F.col("id").isNotNull()
    out = flagged.groupBy("run_id").agg(
        F.count(F.when(has_id & F.col("_ref").isNotNull(), 1)).alias("n_predicted"),
        F.count(F.when(has_id & F.col("_ref").isNull(), 1)).alias("n_unknown"),
        F.sum(F.when(has_id, F.col("_n") - 1).otherwise(0)).alias("_repeats"),
        F.sum(F.when(~has_id, F.col("_n")).otherwise(0)).alias("n_null_id"),
    )
    return out.select(
        "run_id",
        n_refs.alias("n_refs"),
        "n_predicted",
        (n_refs - F.col("n_predicted")).alias("n_missing"),
        "n_unknown",
        (F.col("_repeats") + F.col("n_null_id")).cast("long").alias("n_repeat_lines"),
        F.col("n_null_id").cast("long").alias("n_null_id"),
    )


def pairwise_run_wins(scored: DataFrame, tie_tolerance: float = 1e-12) -> DataFrame:
    """Head-to-head ROUGE-L F of every ordered pair of runs on shared ids.

    The self-join is on ``id``; each id meets at most one row per run, so
    the work is bounded by (runs per id)² per id, never by the corpus.
    """
    # Both sides read the scores; a checkpoint in the shared folder scores
    # each pair once instead of once per side.
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.select("id", "run_id", "rouge_l_f").checkpoint()
    a = scored.select("id", F.col("run_id").alias("run_a"), F.col("rouge_l_f").alias("fa"))
    b = scored.select("id", F.col("run_id").alias("run_b"), F.col("rouge_l_f").alias("fb"))
    d = F.col("fa") - F.col("fb")
    joined = a.join(b, "id").where(F.col("run_a") != F.col("run_b"))
    return joined.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count(F.when(d > tie_tolerance, 1)).alias("wins"),
        F.count(F.when(d < -tie_tolerance, 1)).alias("losses"),
        F.count(F.when(F.abs(d) <= tie_tolerance, 1)).alias("ties"),
        F.avg(d).alias("mean_diff"),
    )


# Cumulative Poisson(1) probabilities P(X <= k) for k = 0..11; a uniform
# draw u maps to the number of thresholds it exceeds.
_POISSON1_CDF = [
    0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
    0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
    0.9999988747974020, 0.9999998885745217, 0.9999999899522336, 0.9999999991683892,
]


def bootstrap_rouge_interval(
    scored: DataFrame,
    resamples: int = 200,
    seed: int = 42,
    level: float = 0.95,
    metric: str = "rouge_l_f",
) -> DataFrame:
    """Per run, a bootstrap confidence interval of the mean ``metric``.

    Poisson bootstrap: in replicate ``b`` each pair carries weight
    ``k ~ Poisson(1)`` drawn from a hash of (seed, b, run, id), so the
    replicates need no per-run sample and survive retries unchanged.  Every
    task adds up its own pairs for all replicates at once and hands on one row
    per run and replicate.  The interval is the percentile interval of the
    replicate means.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        steps = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            runs = batch["run_id"].dictionary_encode()
            codes, values = runs.indices.to_numpy(), batch["x"].to_numpy()
            for start in range(0, len(codes), 4096):
                part = slice(start, start + 4096)
                z = batch["draw"].to_numpy()[part].view(np.uint64)[:, None] + steps
                z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                weight = np.searchsorted(_POISSON1_CDF, (z >> np.uint64(11)) / 2.0**53)
                for code in np.unique(codes[part]):
                    own = codes[part] == code
                    x, w = values[part][own], weight[own]
                    found = np.stack([w.sum(0), x @ w, np.full(resamples, len(x)), np.full(resamples, x.sum())])
                    name = runs.dictionary[int(code)].as_py()
                    sums[name] = sums.get(name, 0) + found
        for name, found in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"run_id": [name] * resamples, "_b": np.arange(resamples), "_w": found[0], "_wx": found[1], "_n": found[2].astype(np.int64), "_x": found[3]})

    draws = scored.select("run_id", F.xxhash64(F.lit(seed), "run_id", "id").alias("draw"), F.col(metric).alias("x"))
    parts = draws.mapInArrow(add_up, "run_id string, _b long, _w double, _wx double, _n long, _x double")
    # A replicate that drew no pair (possible for a run with few pairs) has
    # no mean; try_divide leaves it null and the percentile skips it.
    per_rep = parts.groupBy("run_id", "_b").agg(
        F.try_divide(F.sum("_wx"), F.sum("_w")).alias("_m"), F.sum("_n").alias("_n"), (F.sum("_x") / F.sum("_n")).alias("_mean"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    per_run = per_rep.groupBy("run_id").agg(
        F.max("_n").alias("n_pairs"),
        F.max("_mean").alias("mean"),
        F.percentile(F.col("_m"), F.array(F.lit(lo), F.lit(hi))).alias("_ci"),
    )
    return per_run.select(
        "run_id",
        "n_pairs",
        F.col("mean").alias(f"mean_{metric}"),
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
        F.lit(resamples).alias("n_resamples"),
        F.lit(level).alias("level"),
    )
