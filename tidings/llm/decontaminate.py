"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if long common passages cover enough of the
item, in whatever order they stand.  Runs of `SEED` words that a document
shares with an item are joined first.  They bound the coverage from above, so
only pairs that can reach the threshold are tiled: the longest common run of
words not yet covered is found by running Karp-Rabin hashes, marked in both
texts, and so on until no run of `SEED` words is left.

Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.llm.words import Hasher, Texts, in_chunks, windows
from tidings.session import ensure_checkpoint_dir

SEED = 5
COVERAGE = 0.5
# Seeds that are shipped to every task to thin out the documents (8 bytes each);
# a larger benchmark is joined without that.
SHIPPED_SEEDS = 4_000_000
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())


def folding_hasher() -> Hasher:
    """Hashes that ignore ASCII case and punctuation."""
    return Hasher(ignore_case=True, separators=PUNCTUATION)


def item_words(items: DataFrame) -> DataFrame:
    """``(item_id, words, seeds)``: hashes of each item's words and of its runs of `SEED` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = folding_hasher()
        for batch in batches:
            for start, texts in in_chunks(batch["text"].to_pylist()):
                t = Texts(texts, hasher)
                starts, counts = windows(t.first, SEED)
                seeds = hasher.run(hasher.sums(t.hashes), starts, starts + SEED).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["item_id"].slice(start, len(texts)),
                        pa.array(np.split(t.hashes.view(np.int64), t.first[1:-1]), pa.list_(pa.int64())),
                        pa.array(np.split(seeds, np.cumsum(counts)[:-1]), pa.list_(pa.int64())),
                    ],
                    ["item_id", "words", "seeds"],
                )

    return items.select("item_id", "text").mapInArrow(run, "item_id long, words array<long>, seeds array<long>")


def matched_runs(documents: DataFrame, seeds: np.ndarray | None) -> DataFrame:
    """``(doc_id, found, passage)`` of documents that share a seed.

    ``found`` are the shared seeds and ``passage`` the words under them; a zero
    stands for each stretch of words left out.  Without ``seeds`` every run
    counts as shared."""
    shipped = None if seeds is None else documents.sparkSession.sparkContext.broadcast(np.sort(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = folding_hasher()
        for batch in batches:
            for start, texts in in_chunks(batch["text"].to_pylist()):
                t = Texts(texts, hasher)
                starts, counts = windows(t.first, SEED)
                found = hasher.run(hasher.sums(t.hashes), starts, starts + SEED).view(np.int64)
                owner = np.repeat(np.arange(len(texts)), counts)
                if shipped is not None:
                    known = shipped.value
                    hit = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
                    starts, found, owner = starts[hit], found[hit], owner[hit]
                rows, first = np.unique(owner, return_index=True)
                passages = []
                for at in np.split(starts, first[1:]):
                    if len(at):
                        words = np.unique(at[:, None] + np.arange(SEED))
                        passages.append(np.insert(t.hashes[words], np.flatnonzero(np.diff(words) > 1) + 1, 0).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(rows + start, pa.int64())),
                        pa.array([np.unique(f) for f in np.split(found, first[1:]) if len(f)], pa.list_(pa.int64())),
                        pa.array(passages, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "found", "passage"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, found array<long>, passage array<long>")


def tile(item: np.ndarray, passage: np.ndarray, shortest: int = SEED) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in passage, length)``, longest first, none overlapping another.

    Zeros in ``passage`` match nothing."""
    hasher = Hasher()
    free_item, free_passage = np.ones(len(item), bool), passage != 0
    sums = hasher.sums(item), hasher.sums(passage)

    def common(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of equal free runs of ``length`` words, the first place in the passage for each."""
        starts = []
        for free in (free_item, free_passage):
            taken = np.concatenate([[0], np.cumsum(~free)])
            starts.append(np.flatnonzero(taken[length:] == taken[:-length]) if length <= len(free) else np.zeros(0, int))
        a, b = (hasher.run(s, at, at + length) for s, at in zip(sums, starts, strict=True))
        values, first = np.unique(b, return_index=True)
        if not len(a) or not len(b):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(values, a), len(values) - 1)
        equal = values[at] == a
        return starts[0][equal], starts[1][first[at[equal]]]

    tiles, longest = [], min(len(item), len(passage))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < shortest:
            break
        for a, b in zip(*(x.tolist() for x in common(longest)), strict=True):
            if free_item[a : a + longest].all() and free_passage[b : b + longest].all():
                free_item[a : a + longest] = free_passage[b : b + longest] = False
                tiles.append((a, b, longest))
    return tiles


def leaks(documents: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of ``documents(doc_id, text)`` and ``items(item_id, text)`` whose tiles cover enough of the item.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words
    under tiles, at least the given one) and ``tiles`` (their number).  Items
    of fewer than five words are too short to tell and never leak; null texts
    have no words.  Equal rows give one pair.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = item_words(items.where("item_id is not null")).where(F.size("seeds") > 0).dropDuplicates(["item_id"]).checkpoint()
    seeds = known.select("item_id", F.size("words").alias("n"), F.posexplode("seeds").alias("at", "seed"))
    few = seeds.count() <= SHIPPED_SEEDS
    shipped = seeds.select("seed").distinct().toArrow().to_pandas()["seed"].to_numpy(np.int64) if few else None
    if few and not len(shipped):
        shipped = np.zeros(1, np.int64)
    runs = matched_runs(documents.where("doc_id is not null"), shipped).checkpoint()
    under = F.explode(F.sequence(F.col("at"), F.col("at") + SEED - 1)).alias("word")
    pairs = (
        runs.select("doc_id", F.explode("found").alias("seed")).join(seeds, "seed")
        .select("doc_id", "item_id", "n", under).distinct()
        .groupBy("doc_id", "item_id").agg(F.count("*").alias("words"), F.first("n").alias("n"))
        .where(F.col("words") >= coverage * F.col("n")).select("doc_id", "item_id")
    )
    both = pairs.join(runs.select("doc_id", "passage"), "doc_id").join(known.select("item_id", "words"), "item_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, numbers = [], []
            for item, passage in zip(batch["words"], batch["passage"], strict=True):
                item = item.values.to_numpy().view(np.uint64)
                tiles = tile(item, passage.values.to_numpy().view(np.uint64))
                shares.append(sum(t[2] for t in tiles) / len(item))
                numbers.append(len(tiles))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(shares, pa.float64()), pa.array(numbers, pa.int32())], ["doc_id", "item_id", "coverage", "tiles"]
            )

    tiled = both.select("doc_id", "item_id", "words", "passage").mapInArrow(run, "doc_id long, item_id long, coverage double, tiles int")
    return tiled.where(F.col("coverage") >= coverage).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("tiles").alias("tiles"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item."""
    return leaks(narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text"), narrow(read(spark, data_dir, "benchmark"), item_id="item_id", text="text"))
