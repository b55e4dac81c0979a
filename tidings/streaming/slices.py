"""Tables cut into ordered slices by arrival, for streams that are stopped and started again.

Each slice is a folder of Parquet files of its own.  Slices are written one after
the other, because a file stream takes files in the order of their modification
times; their names are in the same order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.ranking import global_rank, with_quantile_bucket
from tidings.session import job_dir
from tidings.sources.tables import SCHEMAS, read_table

# When a row arrived, for each table that streaming jobs read; ties go by the table's first column.
ARRIVAL = {"news_articles": "ingested_at", "title_predictions": "written_at", "batch_losses": "logged_at", "inference_lines": "line_id"}


def write_slices(df: DataFrame, path: str, arrival: str, key: str, slices: int = 10) -> str:
    """Write ``df`` as ``slices`` folders below ``path``, of equal size up to one row, in order of ``arrival``.

    Returns the folder that holds them; a stream reads it with `read_slices`.
    A second run with as many slices replaces them."""
    timed = df.withColumn("_arrival", F.col(arrival).cast("double"))
    ranked = global_rank(with_quantile_bucket(timed, "_arrival"), [arrival, key], F.col("_qbucket"), rank_col="_place")
    number = (F.floor(F.col("_place") * slices / F.col("_n")) + 1).cast("int")
    ranked.select(*df.columns, number.alias("_slice")).write.mode("overwrite").partitionBy("_slice").parquet(f"{path}/ranked")
    ranked = df.sparkSession.read.schema(f"{df.schema.toDDL()}, _slice int").parquet(f"{path}/ranked")
    folder = f"{path}/of-{slices}"
    for k in range(1, slices + 1):
        ranked.where(F.col("_slice") == k).select(df.columns).write.mode("overwrite").parquet(f"{folder}/slice-{k:06d}")
    return folder


def read_slices(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A stream over the slices in ``folder``, oldest first, one file at a time."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/slice-*")


def streaming_restart_slices(spark: SparkSession, data_dir: str, slices: int = 10) -> DataFrame:
    """Slice every table that streaming jobs read; lists which row went to which slice, as read back."""
    found = []
    for name, arrival in ARRIVAL.items():
        table = read_table(spark, data_dir, name)
        key = table.columns[0]
        folder = write_slices(table, f"{job_dir(spark, 'restart_slices', data_dir)}/{name}", arrival, key, slices)
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/slice-*")
        number = F.regexp_extract("_metadata.file_path", r"/slice-(\d+)/[^/]*$", 1).cast("int")
        found.append(rows.select(F.lit(name).alias("table_name"), number.alias("slice_no"), F.col(key).alias("row_id")))
    return reduce(DataFrame.union, found)
