"""Paths of a de Bruijn graph over many texts: runs of windows that share an anchor.

A window is a fixed number of consecutive words (or bytes) of one text, an
edge of the graph.  Its anchor is the short gram inside it with the smallest
hash, so equal windows have equal anchors wherever they stand.  Neighbouring
windows mostly share their anchor; such a run is one path, kept as one row
with a hash of all it covers.  Two copies of a passage have the same paths,
but for the ones at its ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import Hasher, Texts, in_chunks, mixed, windows

# Bits of a sort key that hold a gram's place in its chunk.
PLACE = np.uint64((1 << 24) - 1)
# Bits of the broadcast table of anchors (8 MB, however many anchors there are).
TABLE_BITS = 26


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words, or bytes; anchors are grams of ``gram`` of them."""

    length: int
    gram: int
    of_bytes: bool = False


class Chunk:
    """Windows of some texts and their paths.

    ``starts`` and ``owner`` tell where each window starts and which text it is
    in.  Path ``i`` has the windows ``path[i]`` up to ``path[i] + n[i]``, all with
    the same place as their leftmost smallest gram, whose hash is ``anchors[i]``.
    A path so never holds two equal windows."""

    def __init__(self, texts: list[bytes], kind: Windows, hasher: Hasher):
        self.kind, self.hasher = kind, hasher
        if kind.of_bytes:
            self.hashes = hasher.values[np.frombuffer(b"".join(texts), np.uint8)]
            self.first = np.cumsum([0, *map(len, texts)])
        else:
            found = Texts(texts, hasher)
            self.hashes, self.first = found.hashes, found.first
        self.starts, counts = windows(self.first, kind.length)
        self.owner = np.repeat(np.arange(len(texts)), counts)
        self.sums = hasher.sums(self.hashes)
        self.path = self.n = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.int64)
        if len(self.starts):
            grams = self.sums[kind.gram :] - self.sums[: -kind.gram]
            grams *= hasher.down[: len(grams)]
            grams ^= grams >> np.uint64(32)
            grams *= np.uint64(0x94D049BB133111EB)
            # The upper bits order grams by hash, the lower ones equal grams by place.
            least = (grams & ~PLACE) | (np.arange(len(grams), dtype=np.uint64) & PLACE)
            width, wanted = 1, kind.length - kind.gram + 1
            while width < wanted:
                step = min(width, wanted - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            least = least[self.starts]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (self.owner[1:] != self.owner[:-1])
            self.path = np.flatnonzero(new)
            self.n = np.diff(self.path, append=len(least))
            start = self.starts[self.path]
            place = start + ((least[self.path] - start.astype(np.uint64)) & PLACE).astype(np.int64)
            self.anchors = mixed(grams[place]).view(np.int64)

    def position(self, window: np.ndarray) -> np.ndarray:
        """Where windows start inside their texts."""
        return self.starts[window] - self.first[self.owner[window]]

    def keys(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the items from ``start`` up to ``end``."""
        if not hasattr(self, "other_sums"):
            self.other_sums = self.hasher.sums(mixed(self.hashes, 77))
        return tuple(self.hasher.run(s, start, end).view(np.int64) for s in (self.sums, self.other_sums))


def scan(df: DataFrame, kind: Windows, make: Callable[[Chunk, list[bytes]], dict[str, np.ndarray]], schema: str, with_id: bool = True) -> DataFrame:
    """Rows made from each chunk of ``df(doc_id, text)``; column ``owner`` of ``make`` becomes ``doc_id``, of the same type as in ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(separators=b"" if kind.of_bytes else b" \t\n\v\f\r")
        for batch in batches:
            for start, texts in in_chunks(batch["text"].to_pylist(), 1 << 18 if kind.of_bytes else 1 << 20):
                columns = make(Chunk(texts, kind, hasher), texts)
                if "owner" in columns:
                    columns = {"doc_id": batch["doc_id"].take(pa.array(columns.pop("owner") + start))} | columns
                yield pa.RecordBatch.from_pydict(columns)

    return df.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(df)}, {schema}" if with_id else schema)


def id_type(df: DataFrame) -> str:
    """The type of ``doc_id``, as Spark writes it."""
    return df.schema["doc_id"].dataType.simpleString()


def text_names(df: DataFrame) -> Callable[[str], Column]:
    """What tells each text of ``df(doc_id, text)`` from all others, given the prefix of both columns.

    That is its id, or its id and hash where any id repeats.  Ids mostly don't,
    and a row is shuffled for many a window, so names are kept short."""
    repeats = df.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").head(1)
    if repeats:
        return lambda prefix: F.struct(F.col(f"{prefix}doc_id").alias("id"), F.xxhash64(f"{prefix}text").alias("text"))
    return lambda prefix: F.col(f"{prefix}doc_id")


def named_texts(df: DataFrame, name: Callable[[str], Column]) -> DataFrame:
    """``(doc_id, text)`` of all rows with an id, each under its own name."""
    return df.where("doc_id is not null").select(name("").alias("doc_id"), "text")


def anchor_table(anchors: DataFrame) -> np.ndarray:
    """Bit table of a column of anchors, for `listed`.  Built by Spark; its size is fixed."""
    bits = anchors.select(
        F.shiftrightunsigned("anchor", 64 - TABLE_BITS + 6).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned("anchor", 64 - TABLE_BITS) % 64).cast("int")).alias("bit"),
    )
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def listed(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether anchors may be in the table; none that is in it is missed."""
    slot = anchors.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def repeated_anchors(df: DataFrame, kind: Windows) -> np.ndarray:
    """Table of the anchors that stand in more than one place."""

    def count(chunk: Chunk, texts: list[bytes]) -> dict[str, np.ndarray]:
        anchors, n = np.unique(chunk.anchors, return_counts=True)
        return {"anchor": anchors, "n": n}

    counts = scan(df, kind, count, "anchor long, n long", with_id=False).groupBy("anchor").agg(F.sum("n").alias("n"))
    return anchor_table(counts.where("n > 1"))


def paths(df: DataFrame, kind: Windows, table: np.ndarray) -> DataFrame:
    """``(doc_id, anchor, key_a, key_b, at, n)``: paths of ``n`` windows from ``at`` on whose anchor is in the table."""
    shipped = df.sparkSession.sparkContext.broadcast(table)

    def make(chunk: Chunk, texts: list[bytes]) -> dict[str, np.ndarray]:
        kept = listed(shipped.value, chunk.anchors)
        first, n = chunk.path[kept], chunk.n[kept]
        start = chunk.starts[first]
        key_a, key_b = chunk.keys(start, start + n + kind.length - 1)
        return {"owner": chunk.owner[first], "anchor": chunk.anchors[kept], "key_a": key_a, "key_b": key_b, "at": chunk.position(first), "n": n}

    return scan(df, kind, make, "anchor long, key_a long, key_b long, at long, n long")


def branches(found: DataFrame) -> DataFrame:
    """Anchors with several different paths, under which single windows may still be equal."""
    shapes = found.select("anchor", "key_a", "key_b").distinct()
    return shapes.groupBy("anchor").agg(F.count("*").alias("shapes")).where("shapes > 1")


def edges(df: DataFrame, kind: Windows, table: np.ndarray) -> DataFrame:
    """``(doc_id, key_a, key_b, at)``: every single window whose anchor is in the table."""
    shipped = df.sparkSession.sparkContext.broadcast(table)

    def make(chunk: Chunk, texts: list[bytes]) -> dict[str, np.ndarray]:
        kept = np.flatnonzero(np.repeat(listed(shipped.value, chunk.anchors), chunk.n))
        start = chunk.starts[kept]
        key_a, key_b = chunk.keys(start, start + kind.length)
        return {"owner": chunk.owner[kept], "key_a": key_a, "key_b": key_b, "at": chunk.position(kept)}

    return scan(df, kind, make, "key_a long, key_b long, at long")


def covered(spans, size: int) -> np.ndarray:
    """Start and end, in turn, of the runs covered by ``spans`` (pairs of start and end) of a text with ``size`` items."""
    change = np.zeros(size + 1, np.int64)
    if len(spans):
        np.add.at(change, spans[:, 0], 1)
        np.add.at(change, spans[:, 1], -1)
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
