"""Similarity join on word 5-grams: MinHash bands find candidates, full sets verify them.

A text's signature is cut into bands; the number of bands and of rows in each
follow from the wanted recall at the threshold.  Texts with an equal band are
candidates.  Their links only have to reach the smallest id of the band, so a
band shared by many texts costs one row for each of them, and connected
candidates make up a cluster.  The members of a cluster are then compared on
their whole sets of 5-grams, two blocks at a time, so that every link between
different texts is counted but no pair is ever written out.

Equal texts are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import summarise_links
from tidings.llm.inputs import narrow, read
from tidings.llm.words import Hasher, Texts, in_chunks, mixed, windows
from tidings.operators.graph import connected_components
from tidings.session import ensure_checkpoint_dir

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.998
HASHES = 128
BLOCK = 512


def plan_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows that still find a pair at the threshold with probability ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def grams(texts: Texts, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's 5-grams and how many it has; a shorter text is one gram, an empty one none."""
    starts, counts = windows(texts.first, WORDS)
    ends = starts + WORDS
    short = np.flatnonzero((counts == 0) & (np.diff(texts.first) > 0))
    if len(short):
        at = np.cumsum(counts)[short]
        starts = np.insert(starts, at, texts.first[short])
        ends = np.insert(ends, at, texts.first[short + 1])
        counts[short] = 1
    return hasher.run(hasher.sums(texts.hashes), starts, ends), counts


def signatures(df: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(doc_id, key_a, key_b, bands)`` of ``df(doc_id, text)``; the keys are equal for equal sets of grams.

    Texts without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        factors = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            ids = batch["doc_id"]
            for start, texts in in_chunks(batch["text"].to_pylist()):
                values, counts = grams(Texts(texts, hasher), hasher)
                some = np.flatnonzero(counts)
                if not len(some):
                    continue
                first = (np.cumsum(counts) - counts)[some]
                least = np.stack([np.minimum.reduceat(values * f, first) for f in factors], 1)
                band = np.zeros((len(some), bands), np.uint64)
                for r in range(rows):
                    band = mixed(band ^ least[:, r::rows], r)
                band = mixed(band + np.arange(bands, dtype=np.uint64))
                keys = [np.add.reduceat(mixed(values, salt), first).view(np.int64) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some + start)), *map(pa.array, keys), pa.array(list(band.view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "key_a", "key_b", "bands"],
                )

    return df.select("doc_id", "text").mapInArrow(run, "doc_id long, key_a long, key_b long, bands array<long>")


def with_grams(df: DataFrame) -> DataFrame:
    """``df(id, copies, cluster, blocks, text)`` with the set of grams in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for start, texts in in_chunks(batch["text"].to_pylist()):
                values, counts = grams(Texts(texts, hasher), hasher)
                sets = [np.unique(v).view(np.int64) for v in np.split(values, np.cumsum(counts)[:-1])]
                kept = [c.slice(start, len(texts)) for c in batch.columns[:4]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.list_(pa.int64()))], ["id", "copies", "cluster", "blocks", "grams"])

    columns = ["id", "copies", "cluster", "blocks"]
    return df.select(*columns, "text").mapInArrow(run, "id long, copies long, cluster long, blocks long, grams array<long>")


def compare(group: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks of a cluster, or within one, by the Jaccard index of whole sets."""
    first, second = group["i"][0].as_py(), group["j"][0].as_py()
    block, ids, copies = (group[c].to_numpy() for c in ("block", "id", "copies"))
    lists = group["grams"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, gram, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = uses[gram] > 1
    owner, gram = owner[shared], (np.cumsum(uses > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [low, low + width])
        has = np.zeros((len(ids), width), np.float32)
        has[owner[a:b], gram[a:b] - low] = 1
        common += has[left] @ has[right].T
    linked = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6
    return summarise_links(linked, left, right, ids, copies)


def link_texts(df: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Near-duplicates among the texts of ``df(doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id
    reachable over links), ``n_links`` (other documents at ``threshold`` or
    above) and ``kept`` (whether that id is the row's own).  Null, empty and
    blank texts and rows with a null id link with nothing.  A text of fewer
    than five words only links with equal ones.  An id given to several rows
    stands for one document.
    """
    ensure_checkpoint_dir(df.sparkSession)
    bands, rows = plan_bands(threshold, recall)
    signed = signatures(df.where("doc_id is not null"), bands, rows).checkpoint()
    classes = signed.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    firsts = signed.join(classes.select("id", "copies", "key_a", "key_b"), ["key_a", "key_b"]).where("doc_id = id")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    roots = banded.groupBy("band").agg(F.min("id").alias("root"), F.max("id").alias("last")).where("root < last")
    clusters = connected_components(banded.join(roots, "band").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    clusters = clusters.withColumnRenamed("component", "cluster")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = clusters.join(blocks, "cluster").join(firsts.select("id", "copies").dropDuplicates(["id"]), "id")
    texts = df.select(F.col("doc_id").alias("id"), "text").join(members, "id").dropDuplicates(["id"])
    placed = with_grams(texts).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "cluster", "id", "copies", "grams", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    found = pairs.groupBy("cluster", "i", "j").applyInArrow(lambda g: compare(g, threshold), "id long, root long, links long").checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(links, "id", "left").join(components, "id", "left").select(
        "key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id")
    )
    linked = signed.select("doc_id", "key_a", "key_b").join(result, ["key_a", "key_b"]).select("doc_id", "class_id", "n_links")
    return df.select("doc_id").join(linked.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicates for every document."""
    return link_texts(narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text"))
