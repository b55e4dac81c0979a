"""Scoring jobs: predicted titles against reference titles.

Each job reads ``news_articles`` (references) and ``title_predictions``
from a data folder and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import dedupe, scoring
from tidings.sources import jsonl
from tidings.sources import tables as tb
from tidings.plans.sql_fragments import strip_sql


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tb.articles(spark, data_dir), tb.predictions(spark, data_dir)


def normalize_reference_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line's title as the scorer reads it: stripped plus one newline."""
    from tidings.functions.text import normalize_title

    corpus = tb.articles(spark, data_dir)
    return corpus.select("line_id", normalize_title("title").alias("norm_title"))


def reference_title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised reference title per article id, the last line winning."""
    return dedupe.reference_titles(tb.articles(spark, data_dir))


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per (run, id), the last written line winning."""
    return dedupe.dedupe_predictions(tb.predictions(spark, data_dir))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference beside each run's prediction, with a missing flag."""
    return scoring.align_predictions(*_inputs(spark, data_dir))


def rouge_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROUGE-1/2/L precision, recall and F for every predicted reference."""
    return scoring.rouge_pair_scores(*_inputs(spark, data_dir))


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-mean ROUGE per run, unscaled."""
    return scoring.score_submission(*_inputs(spark, data_dir))


def score_file_pairs(spark: SparkSession, reference_path: str, prediction_path: str) -> DataFrame:
    """ROUGE of every title of a JSON Lines submission against JSON Lines with the reference titles.

    In both files the last line of an id counts.  Returns ``id``, ``reference``,
    ``prediction`` and the nine scores; fails if a reference has no prediction."""
    predictions = jsonl.read_articles(spark, prediction_path).select(
        F.col("line_id").alias("pred_id"), F.lit("submission").alias("run_id"), "id", "title")
    references = dedupe.reference_titles(jsonl.read_articles(spark, reference_path)).select("id", "title")
    return scoring.score_pairs(scoring.complete_pairs(references, dedupe.dedupe_predictions(predictions)))


def score_files(spark: SparkSession, reference_path: str, prediction_path: str) -> DataFrame:
    """Corpus-mean ROUGE of a JSON Lines submission against JSON Lines with the reference titles.

    Fails if a reference has no prediction."""
    return scoring.corpus_means(score_file_pairs(spark, reference_path, prediction_path), ())


def score_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's nested JSON report per run, unscaled.

    One string per run: ``{"rouge-1": {"p", "r", "f"}, "rouge-2": ..., "rouge-l": ...}``
    with the corpus means of :func:`score_submission`, compact (no indent);
    compare reports as parsed JSON, not as text.
    """
    return scoring.submission_report(score_submission(spark, data_dir))


def rouge_summary_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: mean ROUGE F ×100 and their average."""
    return scoring.rouge_summary_scaled(*_inputs(spark, data_dir)).drop("n_pairs")


def nonempty_pair_rouge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus ROUGE F skipping pairs with an empty side."""
    return scoring.nonempty_pair_rouge(*_inputs(spark, data_dir))


def rouge_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's corpus ROUGE F per publishing site."""
    return scoring.rouge_by_domain(*_inputs(spark, data_dir))


def rouge_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's corpus ROUGE F per reference-length bucket."""
    return scoring.rouge_by_title_length(*_inputs(spark, data_dir))


def lead_baseline_rouge(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROUGE of the first 16 body tokens as a title, per site."""
    return scoring.lead_baseline_rouge(tb.articles(spark, data_dir))


def compare_decoding_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoding runs ranked by scaled mean ROUGE F."""
    summary = scoring.rouge_summary_scaled(*_inputs(spark, data_dir))
    return scoring.compare_strategies(summary, tb.decode_runs(spark, data_dir))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training epoch whose 5-beam titles score best."""
    summary = scoring.rouge_summary_scaled(*_inputs(spark, data_dir))
    return scoring.best_checkpoint(summary, tb.decode_runs(spark, data_dir))


def checkpoint_quality_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled ROUGE of 5-beam checkpoints over epochs."""
    corpus, preds = _inputs(spark, data_dir)
    runs = tb.decode_runs(spark, data_dir)
    # Titles of other runs are left out before they are shuffled and scored.
    summary = scoring.rouge_summary_scaled(corpus, preds.join(scoring.five_beam_runs(runs), "run_id", "left_semi"))
    return scoring.checkpoint_quality_curve(summary, runs)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: references predicted and missed, unknown ids, repeated lines."""
    return scoring.prediction_coverage(*_inputs(spark, data_dir))


def pairwise_run_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head ROUGE-L wins between decoding runs on shared ids."""
    return scoring.pairwise_run_wins(scoring.rouge_pair_scores(*_inputs(spark, data_dir)))


def bootstrap_rouge_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: mean ROUGE-L F with a 95% Poisson-bootstrap interval (200 replicates)."""
    return scoring.bootstrap_rouge_interval(scoring.rouge_pair_scores(*_inputs(spark, data_dir)))


# Reference SQL (DuckDB, tables as views): what each job above returns.

NORMALIZE_REFERENCE_TITLES_SQL = f"SELECT line_id, {strip_sql('title')} || chr(10) AS norm_title FROM news_articles"

REFERENCE_TITLE_TABLE_SQL = f"""
SELECT id, {strip_sql('title')} || chr(10) AS title, min(line_id) OVER (PARTITION BY id) AS first_line_id
FROM news_articles WHERE id IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
"""

DEDUPE_PREDICTIONS_SQL = f"""
SELECT run_id, id, {strip_sql('title')} || chr(10) AS title,
       min(pred_id) OVER w AS first_pred_id, count(*) OVER w AS n_lines
FROM title_predictions WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY run_id, id)
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY pred_id DESC) = 1
"""

ALIGN_PREDICTIONS_SQL = f"""
WITH refs AS ({REFERENCE_TITLE_TABLE_SQL}), p AS ({DEDUPE_PREDICTIONS_SQL}),
runs AS (SELECT DISTINCT run_id FROM title_predictions)
SELECT runs.run_id, refs.id, refs.title AS reference, p.title AS prediction, p.id IS NULL AS missing
FROM refs, runs LEFT JOIN p ON p.run_id = runs.run_id AND p.id = refs.id
"""

PREDICTION_COVERAGE_SQL = f"""
WITH refs AS ({REFERENCE_TITLE_TABLE_SQL}), n AS (SELECT count(*) AS n_refs FROM refs),
per AS (SELECT run_id, id, count(*) AS c FROM title_predictions GROUP BY ALL)
SELECT per.run_id, n.n_refs,
       count(*) FILTER (WHERE per.id IS NOT NULL AND refs.id IS NOT NULL) AS n_predicted,
       n.n_refs - count(*) FILTER (WHERE per.id IS NOT NULL AND refs.id IS NOT NULL) AS n_missing,
       count(*) FILTER (WHERE per.id IS NOT NULL AND refs.id IS NULL) AS n_unknown,
       sum(per.c) - count(*) FILTER (WHERE per.id IS NOT NULL) AS n_repeat_lines,
       coalesce(sum(per.c) FILTER (WHERE per.id IS NULL), 0) AS n_null_id
FROM per LEFT JOIN refs USING (id), n GROUP BY per.run_id, n.n_refs
"""
