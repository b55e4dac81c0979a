"""The project's tables, read from one folder of Parquet files.

Each table is one ``<name>.parquet`` below a data folder.  Readers return
plain DataFrames so that Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of each table.  Declaring them skips schema discovery from
# file footers on every read, and a file that drifts from the declared
# types fails loudly at the scan instead of deep inside a job.
SCHEMAS = {
    "news_articles": "line_id bigint, file_name string, line_no bigint, id string, title string, "
    "maintext string, date_publish timestamp, source_domain string, ingested_at timestamp",
    "inference_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "title_predictions": "pred_id bigint, run_id string, id string, title string, written_at timestamp",
    "decode_runs": "run_id string, family string, strategy string, num_beams int, top_k int, "
    "top_p double, temperature double, max_new_tokens int, no_repeat_ngram_size int, "
    "checkpoint_epoch int, random_state bigint, created_at timestamp",
    "train_runs": "run_id string, family string, batch_size int, accumulation int, epochs int, "
    "log_every int, random_state bigint, started_at timestamp",
    "batch_losses": "loss_id bigint, run_id string, split string, epoch int, batch_id bigint, "
    "step bigint, n_rows int, loss double, logged_at timestamp",
    "vocab_tokens": "token_id int, piece string, is_special boolean",
    "encoded_pairs": "pair_id bigint, split string, source_ids array<int>, target_ids array<int>",
}
TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def inference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_lines")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_predictions")


def decode_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decode_runs")


def train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_losses")


def vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocab_tokens")


def encoded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_pairs")
