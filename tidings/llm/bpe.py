"""Byte-level BPE: texts to token ids and back, with a public tokenizer's vocabulary.

A text is cut at special tokens and then into words by the vocabulary's split
pattern.  Each word starts as single bytes.  A segment tree over its adjacent
pairs holds every pair's merge rank; the root is the lowest rank, leftmost
first.  Merging that pair changes at most three pairs, each a point update
with logarithmic cost, until no pair can be merged.  Words of similar length
are merged together as rows of one array, so the tree's steps are array
operations, and frequent words are looked up instead of merged again.

The vocabulary is read once on Spark's driver and sent along with the tasks; its
size is that of the tokenizer file, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidings.llm.inputs import narrow, read

# How byte-level vocabularies split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(1) << 60
# Word encodings that a task remembers; beyond this it starts afresh.
REMEMBERED_WORDS = 400_000
# Characters of text that are cut into words before any are merged.
CHUNK_CHARS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes get the
    characters from code point 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one tokenizer file (JSON with byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.pieces = [b""] * self.size
        for piece, i in vocab.items():
            self.pieces[i] = bytes(symbols[c] for c in piece)
        for content, i in special.items():
            self.pieces[i] = content.encode()
        self.special = {content: np.uint32(i).tobytes() for content, i in special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, ``NO_PAIR`` where they never merge (-1 is no id)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian, 32 bits) of words of at least one byte each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out: list[bytes] = [b""] * len(words)
        order = np.argsort(lengths, kind="stable")
        leaves = 1 << np.ceil(np.log2(np.maximum(lengths[order], 2))).astype(np.int64)
        for width in np.unique(leaves):
            same = order[leaves == width]
            step = max(1, (1 << 16) // int(width))
            for rows in (same[i : i + step] for i in range(0, len(same), step)):
                ids = self._merge_rows([words[r] for r in rows], int(width))
                kept = ids >= 0
                flat = ids[kept].astype("<u4").tobytes()
                ends = np.cumsum(kept.sum(1)) * 4
                for r, a, b in zip(rows.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    out[r] = flat[a:b]
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> np.ndarray:
        """Merge words of at most ``width`` bytes; -1 marks places without a token.

        Column ``width`` of the symbol and link arrays is a blank that stands
        beyond either end of a word."""
        n = len(words)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        length = np.fromiter(map(len, words), np.int64, n)
        at = np.arange(width)
        inside = at < length[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(inside, self.byte_ids[raw], -1)
        following = np.full((n, width + 1), width, np.int64)
        following[:, :width] = np.where(at + 1 < length[:, None], at + 1, width)
        before = np.full((n, width + 1), width, np.int64)
        before[:, 1:width] = at[: width - 1]

        def leaf(rows: np.ndarray, place: np.ndarray) -> np.ndarray:
            rank = self.ranks(ids[rows, place], ids[rows, following[rows, place]])
            return np.where(rank == NO_PAIR, NO_PAIR, rank * width + place)

        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        rows, places = np.nonzero(inside)
        tree[rows, width + places] = leaf(rows, places)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        active = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(active):
            best = tree[active, 1]
            place = best % width
            gone = following[active, place]
            after = following[active, gone]
            ids[active, place] = self.merged[best // width]
            ids[active, gone] = -1
            following[active, place] = after
            before[active, after] = place
            previous = before[active, place]
            tree[active, width + gone] = NO_PAIR
            tree[active, width + place] = leaf(active, place)
            first = previous == width
            tree[active, np.where(first, width + place, width + previous)] = np.where(
                first, tree[active, width + place], leaf(active, previous)
            )
            changed = [width + gone, width + place, np.where(first, width + place, width + previous)]
            for _ in range(width.bit_length() - 1):
                changed = [c >> 1 for c in changed]
                for c in changed:
                    tree[active, c] = np.minimum(tree[active, 2 * c], tree[active, 2 * c + 1])
            active = active[tree[active, 1] != NO_PAIR]
        return ids[:, :width]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        known: dict[str, bytes] = {}
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self._split(text or ""))
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                yield from self._look_up(waiting, known)
                waiting, chars = [], 0
        yield from self._look_up(waiting, known)

    def _split(self, text: str) -> list[str]:
        split = regex.compile(WORDS).findall
        if not any(s in text for s in self.special):
            return split(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split(part))]

    def _look_up(self, texts: list[list[str]], known: dict[str, bytes]) -> Iterator[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update(self.special)
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        for words in texts:
            yield b"".join([known[w] for w in words])

    def decode(self, ids: bytes | np.ndarray) -> str:
        """Text of ids; bytes that are no valid UTF-8 become replacement characters."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k-entry vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with_column(df: DataFrame, name: str, kind: T.DataType, arrow: pa.DataType, make, source: str) -> DataFrame:
    """``df`` with column ``name`` computed from column ``source`` of each Arrow batch."""
    kept = [f for f in df.schema.fields if f.name != name]
    picked = df.select(*[df[f.name] for f in kept], df[source].alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(make(batch.column(len(kept))), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], values], [*[f.name for f in kept], name])

    return picked.mapInArrow(run, T.StructType([*kept, T.StructField(name, kind)]))


def encode_documents(df: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column ``ids`` (replacing one of that name).

    Null and empty texts have no ids; texts are never cut."""
    codec = Codec(tokenizer_file(tokenizer))

    def make(texts: pa.Array):
        return [np.frombuffer(x, "<i4") for x in codec.encode(map(pa.StringScalar.as_py, texts))]

    return _with_column(df, ids, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), make, text)


def decode_documents(df: DataFrame, tokenizer: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of the token ids in ``ids`` as column ``text``; null ids give an empty text."""
    codec = Codec(tokenizer_file(tokenizer))

    def make(rows: pa.Array):
        return [codec.decode(np.array(x.as_py() or [], "<u4").tobytes()) for x in rows]

    return _with_column(df, text, T.StringType(), pa.string(), make, ids)


def token_digests(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text of ``(doc_id, text)`` and return counts and SHA-256 digests."""
    codec = Codec(tokenizer_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in codec.encode(batch["text"].to_pylist()):
                text = codec.decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
            count, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(count, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return df.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and of the decoded text for every document."""
    return token_digests(narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text"))
