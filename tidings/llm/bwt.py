"""Removal of byte strings that occur more than once, by a Burrows-Wheeler transform.

Only texts that share an anchor can share a long string (see
`tidings.llm.paths`).  Paths that are equal as a whole settle their bytes at
once.  Where one anchor has different paths, the strings under them are
gathered in blocks of about `BLOCK_BYTES`, and each block gets a suffix array
and its Burrows-Wheeler transform.

Common prefixes of neighbouring suffixes then follow in rising order: an
interval of suffixes with a common prefix, extended by one byte to the left,
gives the intervals one byte deeper.  The search goes breadth first and stops
at the minimum length; neighbours that it has not told apart by then share at
least that many bytes.

An anchor with more than `BLOCK_PATHS` different paths would overfill a block.
Its strings are counted one by one, by hash, over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.llm.paths import Chunk, Windows, anchor_table, covered, edges, id_type, listed, named_texts, paths, repeated_anchors, scan, text_names
from tidings.session import work_partitions

# The longer the anchor, the fewer texts share one by chance or by a short common line.
STRING = Windows(length=400, gram=200, of_bytes=True)
BLOCK_BYTES = 1 << 18
BLOCK_PATHS = 4000


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order; symbols are 1 to 256, and 0 ends a string.

    Suffixes are compared up to the end of their string, equal ones by place,
    as if every string had an end of its own.  Ranks of a length give those of
    twice the length."""
    n = len(symbols)
    left = np.flatnonzero(symbols == 0)
    left = left[np.searchsorted(left, np.arange(n))] - np.arange(n)
    key = np.zeros(n, np.int64)
    for i in range(7):
        key <<= 9
        key[: n - i] |= np.where(left[: n - i] >= i, symbols[i:], 0)
    length = 7
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if length > left.max() or new.all():
            return np.argsort(rank * n + np.arange(n))
        follows = np.zeros(n, np.int64)
        follows[: n - length] = np.where(left[: n - length] >= length, rank[length:], 0)
        key = rank * (n + 1) + follows
        length *= 2


def repeated_starts(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where substrings of ``length`` bytes start that also start elsewhere: string numbers and places."""
    sizes = np.array([len(s) + 1 for s in strings])
    first = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + 1
    ends = first + sizes - 1
    symbols[ends] = 0
    order = suffix_array(symbols)
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # Of the suffix one byte longer to the left: its place, and that of the neighbour before it without that byte.
    longer = place[order - 1]
    before = place[(order[longer - 1] + 1) % n]
    same = (longer > 0) & (symbols[order[longer]] == symbols[order[longer - 1]]) & (symbols[order[longer]] > 0)
    before[~same] = -1
    told_apart = np.zeros(n + 1, bool)
    heads = symbols[order]
    told_apart[:-1] = (np.diff(heads, prepend=-1) != 0) | (heads == 0)
    told_apart[-1] = True
    edge = np.flatnonzero(told_apart[:-1])
    for _ in range(1, length):
        if not len(edge):
            break
        bounds = np.flatnonzero(told_apart)
        sizes = bounds[np.searchsorted(bounds, edge) + 1] - edge
        inside = np.repeat(edge - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        inside = inside[before[inside] < np.repeat(edge, sizes)]
        edge = longer[inside]
        edge = edge[~told_apart[edge]]
        told_apart[edge] = True
    alike = ~told_apart[:-1]
    alike[:-1] |= alike[1:]
    starts = np.sort(order[alike])
    owner = np.searchsorted(first, starts, "right") - 1
    return owner, starts - first[owner]


def path_strings(df: DataFrame, kind: Windows, table: np.ndarray) -> DataFrame:
    """``(doc_id, anchor, key_a, key_b, at, string)``: the bytes under every path whose anchor is in the table."""
    shipped = df.sparkSession.sparkContext.broadcast(table)

    def make(chunk: Chunk, texts: list[bytes]) -> dict:
        kept = listed(shipped.value, chunk.anchors)
        first, n = chunk.path[kept], chunk.n[kept]
        start = chunk.starts[first]
        end = start + n + kind.length - 1
        key_a, key_b = chunk.keys(start, end)
        data = b"".join(texts)
        strings = pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
        return {
            "owner": chunk.owner[first], "anchor": chunk.anchors[kept], "key_a": key_a, "key_b": key_b, "at": chunk.position(first), "string": strings,
        }

    return scan(df, kind, make, "anchor long, key_a long, key_b long, at long, string binary")


def repeated_spans(df: DataFrame, kind: Windows = STRING) -> DataFrame:
    """``(doc_id, spans)`` of ``df(doc_id, text)``: byte ranges whose strings of ``kind.length`` bytes also start elsewhere."""
    found = paths(df, kind, repeated_anchors(df, kind))
    keys = ["key_a", "key_b"]
    shapes = found.groupBy("anchor", *keys).agg(F.count("*").alias("uses")).checkpoint()
    whole = found.join(shapes.where("uses > 1").select(*keys), keys).select("doc_id", "at", (F.col("at") + F.col("n") + kind.length - 1).alias("end"))
    anchors = shapes.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").checkpoint()
    size = anchors.where(F.col("paths") <= BLOCK_PATHS).agg(F.sum("paths")).first()[0] or 0
    blocks = max(1, round(size * kind.length * 1.3 / BLOCK_BYTES))
    spans = whole
    if size:
        strings = path_strings(df, kind, anchor_table(anchors.where(F.col("paths") <= BLOCK_PATHS)))
        # The table may list more anchors than it should; the join does not.
        strings = strings.dropDuplicates(keys).join(anchors.where(F.col("paths") <= BLOCK_PATHS).select("anchor"), "anchor")

        def search(block: pa.Table) -> pa.Table:
            owner, start = repeated_starts(block["string"].to_pylist(), kind.length)
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1 if len(start) else first
            at = block["at"].to_numpy()[owner[first]]
            return pa.table({"doc_id": block["doc_id"].take(pa.array(owner[first])), "at": at + start[first], "end": at + start[last] + kind.length})

        # Searching takes long for the bytes it reads, so blocks are spread over more tasks than their size asks for.
        block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")
        dealt = strings.select("doc_id", "at", "string", block).repartition(min(blocks, 4 * work_partitions(df.sparkSession)), "block")
        spans = spans.union(dealt.groupBy("block").applyInArrow(search, f"doc_id {id_type(df)}, at long, end long"))
    crowded = anchors.where(F.col("paths") > BLOCK_PATHS)
    if crowded.head(1):
        single = edges(df, kind, anchor_table(crowded))
        often = single.groupBy(*keys).agg(F.count("*").alias("uses")).where("uses > 1").drop("uses")
        spans = spans.union(single.join(often, keys).select("doc_id", "at", (F.col("at") + kind.length).alias("end")))
    # A text has fewer spans than bytes.
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "end")).alias("spans"))


def cut(text: str | None, ranges: pa.StructScalar, least_words: int = 0) -> tuple[bytes, bytes, int]:
    """The text's bytes, what is left without the ranges, and how many runs were cut out.

    Runs of fewer than ``least_words`` words stay."""
    data, runs = (text or "").encode(), []
    if ranges.is_valid:
        runs = covered(np.stack([ranges.values.field(0).to_numpy(), ranges.values.field(1).to_numpy()], 1), len(data)).tolist()
        if least_words:
            pairs = zip(runs[::2], runs[1::2], strict=True)
            runs = [end for a, b in pairs if len(data[a:b].split()) >= least_words for end in (a, b)]
    around = [0, *runs, len(data)]
    return data, b"".join([data[a:b] for a, b in zip(around[::2], around[1::2], strict=True)]), len(runs) // 2


def remove_repeats(df: DataFrame, kind: Windows = STRING, least_words: int = 0) -> DataFrame:
    """Drop every byte of column ``text`` that lies in a string occurring more than once.

    Strings are ``kind.length`` bytes of UTF-8 inside one text; no copy stays,
    and all are judged on the given texts.  With ``least_words``, repeated runs
    of fewer words stay.  The result has the columns and rows of ``df``,
    whatever their names; a character that a cut splits is dropped whole.  A
    null text stays null; a row with a null ``doc_id`` stays whole and is
    compared with nothing.  Rows may share an id; each is a text of its own.
    """
    names, place = df.columns, df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["row"].flatten()
            pairs = zip(columns[place], batch["spans"], strict=True)
            texts = [cut(t.as_py(), r, least_words)[1].decode("utf-8", "ignore") if r.is_valid else t.as_py() for t, r in pairs]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return _with_spans(df, kind).mapInArrow(run, df.schema)


def _with_spans(df: DataFrame, kind: Windows) -> DataFrame:
    """Every row of ``df`` as a struct ``row``, beside its repeated ``spans``."""
    name = text_names(df)
    spans = repeated_spans(named_texts(df, name), kind)
    return df.select(F.struct(*df.columns).alias("row")).join(spans, name("row.") == F.col("doc_id"), "left").select("row", "spans")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document without its repeated strings."""
    documents = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            doc_id, texts = batch["row"].flatten()
            for text, ranges in zip(texts, batch["spans"], strict=True):
                data, kept, runs = cut(text.as_py(), ranges)
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [doc_id, *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return _with_spans(documents, STRING).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
