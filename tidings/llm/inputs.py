"""Reading the document tables and picking the columns that an operator needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder holding one Parquet file or folder per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def narrow(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, renamed: ``narrow(df, doc_id="id")`` reads ``id`` as ``doc_id``.

    Operators work on such narrow frames, so that other columns of the input
    are neither shuffled nor able to clash with the operator's own names.
    """
    return df.select(*[df[source].alias(name) for name, source in columns.items()])


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``.

    A null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
