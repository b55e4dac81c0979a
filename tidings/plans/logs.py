"""Trainer-log jobs over ``batch_losses`` and ``train_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import dedupe, losses
from tidings.plans.inference import job_dir
from tidings.sources import tables as tb
from tidings.sources.curves import write_curves


def dedupe_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving row per logged batch, the latest log line winning."""
    return dedupe.dedupe_batch_log(tb.batch_losses(spark, data_dir))


def validation_loss_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: row-weighted mean validation loss."""
    return losses.validation_loss_by_epoch(tb.batch_losses(spark, data_dir))


def training_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged training curve: every log_every-th step's last batch loss / accumulation."""
    return losses.training_loss_log(tb.batch_losses(spark, data_dir), tb.train_runs(spark, data_dir))


def eval_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation row per run and epoch, keyed by the epoch's last step.

    Each run's curve is also written as CSV, with the header ``step,eval_loss``,
    below the job's folder."""
    table = losses.eval_metrics_table(tb.batch_losses(spark, data_dir))
    write_curves(table.select("run_id", "step", "eval_loss"), f"{job_dir(spark, 'eval_metrics', data_dir)}/curves")
    return table


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss on one step axis per run."""
    return losses.learning_curves(tb.batch_losses(spark, data_dir), tb.train_runs(spark, data_dir))


def best_validation_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: best validation epoch and epochs since, for early stopping."""
    return losses.best_validation_epoch(tb.batch_losses(spark, data_dir))


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per training run: log rows, re-logged batches, bad losses, final loss."""
    return losses.training_run_summary(tb.batch_losses(spark, data_dir), tb.train_runs(spark, data_dir))


def update_step_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches and steps per epoch, and logged steps that disagree."""
    return losses.update_step_plan(tb.batch_losses(spark, data_dir), tb.train_runs(spark, data_dir))


# Reference SQL (DuckDB, tables as views): what each job above returns.
DEDUPED_LOG_SQL = """
SELECT run_id, split, epoch, batch_id, step, n_rows, loss, logged_at,
       count(*) OVER (PARTITION BY run_id, split, epoch, batch_id) AS n_logged
FROM batch_losses
QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch, batch_id ORDER BY loss_id DESC) = 1
"""

DEDUPE_BATCH_LOG_SQL = DEDUPED_LOG_SQL

VALIDATION_LOSS_BY_EPOCH_SQL = f"""
WITH d AS ({DEDUPED_LOG_SQL}), v AS (
  SELECT *, loss IS NOT NULL AND NOT isnan(loss) AS ok FROM d WHERE split = 'validation')
SELECT run_id, epoch,
       sum(CASE WHEN ok THEN loss * n_rows END) / sum(CASE WHEN ok THEN n_rows END) AS eval_loss,
       count(*) FILTER (WHERE ok) AS n_batches, count(*) FILTER (WHERE NOT ok) AS n_skipped
FROM v GROUP BY run_id, epoch
"""

TRAINING_LOSS_LOG_SQL = f"""
WITH d AS ({DEDUPED_LOG_SQL}), t AS (
  SELECT d.*, r.log_every, r.accumulation FROM d JOIN train_runs r USING (run_id)
  WHERE d.split = 'train' AND d.step IS NOT NULL AND d.step % r.log_every = 0)
SELECT run_id, step,
       CASE WHEN loss IS NULL OR isnan(loss) THEN NULL ELSE loss / accumulation END AS train_loss
FROM t QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY batch_id DESC, epoch DESC) = 1
"""

EVAL_METRICS_TABLE_SQL = f"""
WITH d AS ({DEDUPED_LOG_SQL}),
s AS (SELECT run_id, epoch, max(step) AS step FROM d WHERE split = 'train' GROUP BY ALL),
v AS ({VALIDATION_LOSS_BY_EPOCH_SQL})
SELECT v.run_id, v.epoch, s.step, v.eval_loss FROM v LEFT JOIN s USING (run_id, epoch)
"""

LEARNING_CURVES_SQL = f"""
WITH t AS ({TRAINING_LOSS_LOG_SQL}), e AS (SELECT * FROM ({EVAL_METRICS_TABLE_SQL}) WHERE step IS NOT NULL),
j AS (SELECT coalesce(t.run_id, e.run_id) AS run_id, coalesce(t.step, e.step) AS step, t.train_loss, e.eval_loss
      FROM t FULL OUTER JOIN e ON t.run_id = e.run_id AND t.step = e.step)
SELECT j.run_id, j.step, j.train_loss, j.train_loss * r.accumulation AS train_loss_unscaled, j.eval_loss
FROM j LEFT JOIN train_runs r USING (run_id)
"""

BEST_VALIDATION_EPOCH_SQL = f"""
WITH e AS (SELECT * FROM ({EVAL_METRICS_TABLE_SQL}) WHERE eval_loss IS NOT NULL),
b AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY eval_loss, epoch) = 1),
l AS (SELECT run_id, max(epoch) AS last_epoch FROM e GROUP BY run_id)
SELECT b.run_id, b.epoch AS best_epoch, b.step AS best_step, b.eval_loss AS best_eval_loss, l.last_epoch,
       l.last_epoch - b.epoch AS epochs_since_best
FROM b JOIN l USING (run_id)
"""

TRAINING_RUN_SUMMARY_SQL = f"""
WITH raw AS (SELECT run_id, count(*) AS n, max(epoch) AS last_epoch,
                    count(DISTINCT (split, epoch, batch_id)) AS keys FROM batch_losses GROUP BY run_id),
d AS ({DEDUPED_LOG_SQL}),
bad AS (SELECT run_id, count(*) FILTER (WHERE loss IS NULL OR isnan(loss)) AS n_bad FROM d GROUP BY run_id),
v AS ({VALIDATION_LOSS_BY_EPOCH_SQL})
SELECT r.run_id, r.family, coalesce(raw.n, 0) AS n_log_rows, coalesce(raw.n - raw.keys, 0) AS n_relogged,
       coalesce(bad.n_bad, 0) AS n_bad_loss, raw.last_epoch, v.eval_loss AS final_eval_loss
FROM train_runs r LEFT JOIN raw USING (run_id) LEFT JOIN bad USING (run_id)
LEFT JOIN v ON v.run_id = r.run_id AND v.epoch = raw.last_epoch
"""

UPDATE_STEP_PLAN_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUPED_LOG_SQL}) WHERE split = 'train'),
b AS (SELECT run_id, count(DISTINCT batch_id) AS batches_per_epoch FROM d WHERE epoch = 1 GROUP BY run_id),
p AS (SELECT r.run_id, b.batches_per_epoch, CAST(ceil(b.batches_per_epoch / r.accumulation) AS BIGINT) AS spe,
             r.epochs, r.accumulation FROM train_runs r JOIN b USING (run_id))
SELECT p.run_id, p.batches_per_epoch, p.spe AS steps_per_epoch, p.spe * p.epochs AS total_steps,
       (SELECT count(*) FROM d WHERE d.run_id = p.run_id AND d.step IS DISTINCT FROM
            (d.epoch - 1) * p.spe + floor(d.batch_id / p.accumulation) + 1) AS n_step_mismatch
FROM p
"""
