"""Exact global ranks without a single-partition window.

Splits, epoch shuffles and batch layouts need each row's exact position in
a total order.  ``Window.orderBy`` without a partition would pull the whole
corpus into one task, so ranks here are computed in three distributed
steps:

1. every row gets a bucket that is monotone in the sort order;
2. a small aggregate counts rows per bucket, and a window over that
   aggregate (at most ``groups x buckets`` rows) turns counts into offsets;
3. rows join their bucket's offset (a broadcast whose size is bounded by
   the bucket count, not by the data) and add ``row_number()`` inside the
   bucket, a window partitioned by (group, bucket).

Pseudo-random orders come from ``xxhash64(seed, ..., key)``: the same seed
gives the same order under any partitioning, file layout or retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 65,536 buckets: at 10^10 rows a bucket's row_number window holds about
# 150k rows, while the offset table stays a few hundred thousand rows at most.
DEFAULT_BUCKET_BITS = 16


def seeded_hash(seed, *cols) -> Column:
    """A 64-bit pseudo-random sort key from a seed and key columns."""
    return F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h: Column, bits: int = DEFAULT_BUCKET_BITS) -> Column:
    """High bits of a signed 64-bit hash; monotone in the hash."""
    return F.shiftright(h, 64 - bits)


# Quantile buckets: the quantile query's cost grows about with the square of
# the bucket count (1 s at 4,096, 14 s at 65,536).  At relative error 1e-4
# each split is within 1e-4 * N of its target rank, so no bucket holds more
# than about N / 2,300 rows: 4 M rows per row_number task at 10^10 rows.
QUANTILE_BUCKETS = 4096
QUANTILE_ERROR = 1e-4


def with_quantile_bucket(df: DataFrame, col: str, out: str = "_qbucket",
                         buckets: int = QUANTILE_BUCKETS, relative_error: float = QUANTILE_ERROR) -> DataFrame:
    """Add ``out``, a bucket of a numeric column that is monotone in it and balanced.

    Split points are approximate quantiles from one pass over the input (at
    most ``buckets - 1`` values reach the driver, whatever the data size);
    Spark's ``Bucketizer`` then finds each row's bucket by binary search.
    Unlike equal-width buckets, clustered or sparse keys (ids carrying a
    partition number in their high bits, say) still give buckets of about
    ``N / buckets`` rows.  Null keys get bucket -1, first like in an
    ascending sort.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    qs = sorted(set(df.approxQuantile(col, probs, relative_error)))
    if not qs:
        return df.withColumn(out, F.lit(-1).cast("long"))
    splits = [float("-inf"), *qs, float("inf")]
    tmp = f"{out}_d"
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.col(out)).cast("long")).drop(tmp)


def global_rank(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    partition_cols: Sequence[str] = (),
    rank_col: str = "pos",
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Add a 0-based exact rank by ``order`` within each ``partition_cols`` group.

    ``bucket`` must be non-decreasing in ``order`` within a group.  Also adds
    ``_n``, the group's row count.  Set ``broadcast_offsets=False`` when the
    number of distinct buckets is not bounded by construction (one per file
    split, say): adaptive execution then broadcasts the offsets only when
    their measured size is small and joins them by shuffle otherwise.
    """
    parts = list(partition_cols)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w_before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts,
        "_bucket",
        F.coalesce(F.sum("_cnt").over(w_before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*parts)).alias("_n"),
    )
    # offsets holds one row per (group, bucket): bounded by the bucket count.
    joined = keyed.join(F.broadcast(offsets) if broadcast_offsets else offsets, [*parts, "_bucket"])
    w_in = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(w_in) - 1)
    return ranked.drop("_bucket", "_offset")


def train_test_split(
    pairs: DataFrame, key: str = "line_id", test_size: float = 0.1, seed: int = 42
) -> DataFrame:
    """Seeded, disjoint split: exactly ``ceil(test_size * N)`` rows are ``test``.

    Rows are ordered by ``xxhash64(seed, key)`` (ties by key) and the first
    ``ceil(test_size * N)`` become ``test``.  Adds ``split`` and ``split_pos``
    (the row's rank in that seeded order).
    """
    keyed = pairs.withColumn("_h", seeded_hash(seed, key))
    ranked = global_rank(keyed, ["_h", key], hash_bucket(F.col("_h")), rank_col="split_pos")
    n_test = share_of(F.col("_n"), test_size)
    out = ranked.withColumn("split", F.when(F.col("split_pos") < n_test, "test").otherwise("train"))
    return out.drop("_h", "_n")


def share_of(n: Column, share: float) -> Column:
    """``share * n``, rounded up.  Computed in whole numbers: as doubles, 0.1 * 70 is more than 7."""
    part = Fraction(str(share))
    scaled = n * part.numerator + (part.denominator - 1)
    return ((scaled - scaled % part.denominator) / part.denominator).cast("long")


def split_newest(df: DataFrame, key: str, share: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """All other rows, and the ``share`` of rows (rounded up) with the greatest ``key``."""
    ranked = global_rank(with_quantile_bucket(df, key), [key], F.col("_qbucket"), rank_col="_place")
    newest = F.col("_place") >= F.col("_n") - share_of(F.col("_n"), share)
    return ranked.where(~newest).select(df.columns), ranked.where(newest).select(df.columns)


def epoch_schedule(
    split: DataFrame,
    epochs: int = 10,
    batch_size: int = 8,
    seed: int = 42,
    key: str = "line_id",
) -> DataFrame:
    """Per-epoch training order: a fresh seeded permutation of ``train`` each epoch.

    ``test`` rows become ``validation`` and keep one seeded order in every
    epoch.  Columns: split, epoch, key, pos, batch_id (= pos div batch_size).
    """
    epoch_col = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    train = split.where(F.col("split") == "train").select(key, epoch_col)
    train = train.withColumn("_h", seeded_hash(seed, F.col("epoch"), F.col(key)))
    train = global_rank(train, ["_h", key], hash_bucket(F.col("_h")), ["epoch"]).select(
        F.lit("train").alias("split"), "epoch", key, "pos"
    )
    val = split.where(F.col("split") == "test").select(key)
    val = val.withColumn("_h", seeded_hash(seed, F.lit("validation"), F.col(key)))
    val = global_rank(val, ["_h", key], hash_bucket(F.col("_h"))).select(
        F.lit("validation").alias("split"), epoch_col, key, "pos"
    )
    both = train.unionByName(val)
    return both.select(
        "split",
        F.col("epoch").cast("int").alias("epoch"),
        key,
        F.col("pos").cast("long").alias("pos"),
        F.floor(F.col("pos") / batch_size).cast("long").alias("batch_id"),
    )
