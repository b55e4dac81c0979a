"""Near-duplicate embeddings: cross-polytope hashing with multiprobe buckets and verified pairs.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it then lies closest to.  Each vector goes to the bucket of its
closest axes and, as a probe, to those of its second choices.  Vectors that
share a bucket and a label are compared by cosine in double precision, so no
link below the threshold is ever reported.  The number of hash tables follows
from the wanted recall at the threshold.

Pairs are never written out.  A bucket is cut into blocks of at most
``BLOCK`` vectors, two blocks at a time are compared as matrices, and what
leaves a comparison is one row per linked vector: how many links it has and
which group it belongs to.  A large group of copies is so spread over many
tasks, and equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import summarise_links
from tidings.llm.inputs import narrow, read
from tidings.operators.graph import connected_components

THRESHOLD = 0.93
RECALL = 0.995
BLOCK = 1024
# Vectors of one label that a bucket holds on average before hashes get longer.
BUCKET_ROWS = 2000


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of rows: three turns of random signs and a Hadamard transform."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for turn in range(3):
        x = x * np.random.default_rng([seed, turn]).choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
        x = x / math.sqrt(width)
    return x


def buckets(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers, ``1 + hashes`` for each table: the closest axes, then one second choice at a time."""
    out = []
    for table in range(tables):
        best, second = [], []
        for h in range(hashes):
            y = rotate(x, table * hashes + h)
            order = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
            top = np.take_along_axis(y, order, 1)
            flip = np.abs(top[:, 0]) < np.abs(top[:, 1])
            order[flip], top[flip] = order[flip, ::-1], top[flip, ::-1]
            axis = order * 2 + (top < 0)
            best.append(axis[:, 0])
            second.append(axis[:, 1])
            sides = 2 * y.shape[1]
        for probe in range(-1, hashes):
            number = np.full(len(x), table, np.int64)
            for h in range(hashes):
                number = number * sides + (second[h] if h == probe else best[h])
            out.append(number)
    return np.stack(out, 1)


def tables_for(dim: int, hashes: int, threshold: float, recall: float) -> int:
    """Tables needed so that two vectors at the threshold meet with probability ``recall``.

    How often they meet in one table is measured on random pairs at that cosine."""
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 2000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    near = threshold * a + math.sqrt(1 - threshold**2) * b
    u, v = buckets(a, 1, hashes), buckets(near, 1, hashes)
    meet = (u[:, :, None] == v[:, None, :]).any((1, 2)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - meet, 1e-9))))


def compare(group: pa.Table, threshold: float) -> pa.Table:
    """Links within one bucket between two of its blocks (or within one block)."""
    first, second, bucket = (group[c][0].as_py() for c in ("i", "j", "bucket"))
    block = group["block"].to_numpy()
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    x = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = group["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    linked = x[left] @ x[right].T >= threshold
    if first == second:
        np.fill_diagonal(linked, False)
    if linked.any():
        # A pair counts in the first bucket where it meets only.
        for u in range(codes.shape[1]):
            for v in range(codes.shape[1]):
                a, b = codes[left, u][:, None], codes[right, v][None, :]
                linked &= ~((a == b) & (a < bucket))
    return summarise_links(linked, left, right, ids, copies)


def link_vectors(df: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Links between the vectors of ``df(vec_id, embedding, label)`` with equal labels.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors at
    ``threshold`` or above), ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether that is the row's own id).  Vectors that are
    null, zero, or hold null or non-finite values have no links, nor have
    rows with a null label or id; vectors of different lengths never link.
    """
    usable = F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0), F.lit(False)
    )
    rows = df.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    good = rows.where(usable & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sizes = distinct.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"), F.countDistinct("label").alias("labels")).collect()
    found = None
    for size in sizes:
        sides = 2 << max(1, (size.dim - 1).bit_length())
        hashes = max(1, round(math.log(max(1, size.n / size.labels / BUCKET_ROWS), sides) + 0.49))
        links = _links_of_length(distinct.where(F.size("vector") == size.dim), size.dim, hashes, threshold, recall)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.groupBy("id", "root").agg(F.sum("links").alias("links")).checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_vector = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("label").alias("its_label"), F.col("vector").alias("its_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("its_label")) & (F.col("vector") == F.col("its_vector")) & usable & F.col("id").isNotNull()
    return rows.join(per_vector, same, "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links_of_length(distinct: DataFrame, dim: int, hashes: int, threshold: float, recall: float) -> DataFrame:
    """``(id, root, links)`` of distinct vectors of one length, one row per vector and comparison."""
    tables = tables_for(dim, hashes, threshold, recall)

    def add_buckets(batches):
        for batch in batches:
            x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dim).astype(np.float64)
            numbers = buckets(x / np.abs(x).max(1, keepdims=True), tables, hashes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(numbers), pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])

    kind = distinct.schema["label"].dataType.simpleString()
    value = distinct.schema["vector"].dataType.simpleString()
    hashed = distinct.mapInArrow(add_buckets, f"label {kind}, vector {value}, id long, copies long, buckets array<long>")
    placed = hashed.withColumn("bucket", F.explode("buckets"))
    key = ["label", "bucket"]
    counts = hashed.select("label", F.explode("buckets").alias("bucket")).groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
    blocks = placed.join(counts.where("n > 1"), key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        *key, "id", "copies", "vector", "buckets", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    return pairs.groupBy(*key, "i", "j").applyInArrow(lambda group: compare(group, threshold), "id long, root long, links long")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the whole embedding table."""
    return link_vectors(narrow(read(spark, data_dir, "embeddings"), vec_id="vec_id", embedding="embedding", label="label"))
