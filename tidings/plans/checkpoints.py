"""Saving and reloading the fitted title model per epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.plans.inference import job_dir
from tidings.plans.titlemodel import fitted_counts
from tidings.sources import checkpoints
from tidings.sources import tables as tb


def checkpoint_round_trip(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Fit, save as ``epoch`` with the vocabulary, reload that epoch's model table."""
    path = job_dir(spark, "checkpoints", data_dir)
    checkpoints.save_checkpoint(fitted_counts(spark, data_dir), tb.vocab(spark, data_dir), path, epoch)
    model, _vocab = checkpoints.load_checkpoint(spark, path, epoch)
    return model.select("prev", "token", "n")
