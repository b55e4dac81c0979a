"""Reproducible shuffle of a table into shards by a keyed permutation of its row numbers.

Rows are numbered in the order of a key.  A Feistel network permutes the row
numbers; a row's new number gives its shard (remainder) and its slot in the
shard (quotient).  Shard sizes differ by one row at most, slots have no gaps,
and anyone who knows a row's number, the row count and the seed can compute
where the row went without reading the data.

The network works on pairs of digits ``(left, right)`` of a ``left_size x
right_size`` grid that holds all row numbers and fewer than ``left_size``
spare cells.  Numbers that land on a spare cell are permuted again until they
land on a row number (cycle walking).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.operators.ranking import global_rank, with_quantile_bucket

ROUNDS = 6
SHARDS = 40


def grid(n_rows: int) -> tuple[int, int]:
    """Sides of a near-square grid with at least ``n_rows`` cells and few spare ones."""
    left = math.isqrt(max(n_rows, 1) - 1) + 1
    return left, -(-max(n_rows, 1) // left)


def permute(number: Column, n_rows: int, seed: int) -> Column:
    """One pass of the Feistel network: a bijection of the grid's cell numbers."""
    left_size, right_size = grid(n_rows)

    def one_round(digits: Column, key: Column) -> Column:
        left = F.pmod(digits["left"] + F.pmod(F.xxhash64(digits["right"], key), F.lit(left_size)), F.lit(left_size))
        right = F.pmod(digits["right"] + F.pmod(F.xxhash64(left, key + 1), F.lit(right_size)), F.lit(right_size))
        return F.struct(left.alias("left"), right.alias("right"))

    digits = F.struct(F.call_function("div", number, F.lit(right_size)).alias("left"), (number % right_size).alias("right"))
    keys = F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda i: F.xxhash64(F.lit(seed), i))
    return F.aggregate(keys, digits, one_round, lambda d: d["left"] * right_size + d["right"])


def longest_walk(spark: SparkSession, n_rows: int, seed: int) -> int:
    """Passes after which every row number has landed on a row number.

    A row's walk only goes on through spare cells, and enters them at one that
    no spare cell leads to.  Following those entries is enough; there are
    fewer of them than the square root of ``n_rows``, plus one.
    """
    left_size, right_size = grid(n_rows)
    spare = spark.range(n_rows, left_size * right_size).toDF("at")
    step = permute(F.col("at"), n_rows, seed).alias("at")
    walking, passes = spare.join(spare.select(step), "at", "left_anti"), 1
    while walking.head(1):
        walking, passes = walking.select(step).where(F.col("at") >= n_rows), passes + 1
    return passes


def shard_rows(df: DataFrame, key: str, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row of ``df``.

    ``key`` is a numeric column whose order numbers the rows; the same table,
    key and seed give the same layout under any partitioning.  Rows with a
    null key come first.  Rows with equal keys are numbered by their other
    columns, and only rows equal in all columns can swap places.  Columns
    named ``shard`` or ``slot`` in the input are replaced.  An empty table
    gives an empty result.
    """
    kept = df.drop("shard", "slot")
    n_rows = kept.count()
    numbered = global_rank(
        with_quantile_bucket(kept, key, out="_key_bucket"),
        order=[F.col(key).asc_nulls_first(), F.xxhash64(*[F.col(c) for c in kept.columns])],
        bucket=F.col("_key_bucket"),
        rank_col="_at",
    )
    numbered = numbered.withColumn("_at", permute(F.col("_at"), n_rows, seed))
    for _ in range(longest_walk(df.sparkSession, n_rows, seed) - 1):
        again = permute(F.col("_at"), n_rows, seed)
        numbered = numbered.withColumn("_at", F.when(F.col("_at") >= n_rows, again).otherwise(F.col("_at")))
    return numbered.select(
        *kept.columns,
        (F.col("_at") % shards).cast("int").alias("shard"),
        F.call_function("div", F.col("_at"), F.lit(shards)).alias("slot"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards with equal row counts.

    ``size`` is the text's UTF-8 length plus 16 bytes per record; a null text
    has no bytes.  Only ids, sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
