"""What the jobs write beside the table they return."""

import glob

from pyspark.sql import functions as F

from tidings.plans import corpus, logs, requests
from tidings.session import job_dir
from tidings.sources import tables as tb


def test_eval_curves_are_csv_with_step_and_loss(spark, tiny_dir):
    table = logs.eval_metrics_table(spark, tiny_dir).collect()
    files = glob.glob(f"{job_dir(spark, 'eval_metrics', tiny_dir)}/curves/run_id=*/*.csv")
    rows = [open(f, encoding="utf-8").read().splitlines() for f in files]
    assert rows and all(r[0] == "step,eval_loss" for r in rows)
    assert sum(len(r) - 1 for r in rows) == len(table)


def test_rejected_training_lines_are_counted(spark, tiny_dir):
    kept = corpus.load_training_pairs(spark, tiny_dir).count()
    rejected = spark.read.json(f"{job_dir(spark, 'training_pairs', tiny_dir)}/rejected").first().n_rejected
    assert kept + rejected == tb.articles(spark, tiny_dir).count()


def test_quarantine_is_written(spark, tiny_dir):
    requests.read_inference_lines(spark, tiny_dir)
    written = spark.read.parquet(f"{job_dir(spark, 'requests', tiny_dir)}/quarantine")
    assert sorted(written.collect()) == sorted(requests.quarantine_inference_lines(spark, tiny_dir).collect())


def test_current_articles_merge_into_the_stored_table(spark, tiny_dir, scratch):
    lines = tb.articles(spark, tiny_dir)
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    lines.where(F.col("line_id") <= middle).write.parquet(f"{scratch}/news_articles.parquet")
    corpus.upsert_current_articles(spark, scratch).count()
    lines.where(F.col("line_id") > middle).write.mode("append").parquet(f"{scratch}/news_articles.parquet")
    merged = corpus.upsert_current_articles(spark, scratch)
    again = corpus.upsert_current_articles(spark, scratch)
    want = sorted(corpus.dedupe.current_articles(lines).select(merged.columns).collect(), key=str)
    assert sorted(merged.collect(), key=str) == want == sorted(again.collect(), key=str)


def test_articles_whose_lines_are_gone_are_gone(spark, tiny_dir, scratch):
    lines = tb.articles(spark, tiny_dir)
    lines.write.parquet(f"{scratch}/news_articles.parquet")
    corpus.upsert_current_articles(spark, scratch).count()
    half = lines.where(F.col("line_id") % 2 == 0)
    half.write.mode("overwrite").parquet(f"{scratch}/news_articles.parquet")
    got = corpus.upsert_current_articles(spark, scratch)
    assert sorted(got.collect(), key=str) == sorted(corpus.dedupe.current_articles(half).collect(), key=str)
