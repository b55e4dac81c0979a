"""Secrets in text: known credential shapes, and tokens that pass a battery of randomness tests.

Assignments to names such as ``token``, cloud access keys and long runs of hex
digits are found by pattern.  Every other long token is tested as what it may
encode (hex, one-case letters, base 32, letters and digits, base 64):

    chi-squared           are the letters and symbols of the alphabet used evenly?
    runs                  does it change sides of the alphabet's middle as often as chance would?
    serial correlation    is a symbol independent of the one before it?

The three p-values are combined by Fisher's method into one sum, small for
random tokens; where it is large, the token is not random.  Ordinary writing gives a larger sum, but a short token can't
differ much from chance.  So the sum is compared with that of writing of the
same length: strings drawn from the letter pairs that the whole corpus uses,
with digits and capitals strewn in as evenly as the encoding has them.  This
gives each token the probability of looking so random by accident, and the
Benjamini-Hochberg procedure over all distinct tokens of the corpus keeps the
expected share of false finds below a limit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.session import spread_for_cpu

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# The lengths are part of these two patterns: a run that is too short holds no longer one.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Alphabets from the narrowest to the widest; a token is tested on the first that holds all of it.
# Digits alone are numbers, not credentials.
ENCODINGS = (
    DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
    UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_",
)
FALSE_SHARE = 0.01
# Fisher's sum of three tests exceeds this for one random token in a thousand; above it, a token is not random.
PASSES = 22.46
# Text-like strings drawn for each encoding and length, and the lengths; others are interpolated.
DRAWS = 1000
LENGTHS = (16, 20, 26, 34, 48, 72, 128, 256)
# Probabilities are counted in steps of a tenth of their natural logarithm, down to e**-60.
STEPS, LEAST_LOG = 10, 60


def upper_tail(x: np.ndarray) -> np.ndarray:
    """Probability that a standard normal value exceeds ``x``."""
    return np.array([0.5 * math.erfc(v / math.sqrt(2)) for v in np.atleast_1d(x)])


def battery(symbols: np.ndarray, alphabet: str) -> np.ndarray:
    """Fisher's sum over the three tests for each row of ``symbols`` (places in the alphabet).

    A letter and its capital count as one symbol of the chi-squared test: short tokens have too few symbols to tell more apart."""
    n, length = symbols.shape
    size, folded = len(alphabet), np.unique(list(alphabet.lower()), return_inverse=True)[1]
    expected = np.bincount(folded) * length / size
    counts = np.zeros((n, len(expected)))
    np.add.at(counts, (np.arange(n)[:, None], folded[symbols]), 1)
    chi = ((counts - expected) ** 2 / expected).sum(1)
    free = len(expected) - 1
    uniform = upper_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    above = symbols >= size // 2
    changes = (above[:, 1:] != above[:, :-1]).sum(1)
    share = (size // 2) / size
    chance = 2 * share * (1 - share)
    runs = 2 * upper_tail(np.abs(changes - chance * (length - 1)) / math.sqrt((length - 1) * chance * (1 - chance) + 1e-9))
    centred = symbols - (size - 1) / 2
    lag = (centred[:, 1:] * centred[:, :-1]).sum(1) / ((size**2 - 1) / 12) / math.sqrt(length - 1)
    serial = 2 * upper_tail(np.abs(lag))
    return -2 * np.log(np.clip([uniform, runs, serial], 1e-300, 1)).sum(0)


def letter_pairs(df: DataFrame) -> np.ndarray:
    """How often each letter follows each letter in ``df(text)``, case aside; 26 by 26 counts over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(256, 26)
        for i, (a, b) in enumerate(zip(LOWER, UPPER, strict=True)):
            place[ord(a)] = place[ord(b)] = i
        total = np.zeros(27 * 27, np.int64)
        for batch in batches:
            for text in batch["text"]:
                letters = place[np.frombuffer((text.as_py() or "").encode(), np.uint8)]
                total += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(27 * 27), "n": total})

    counts = df.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(27 * 27)
    table[counts["pair"].to_numpy()] = counts["n"].to_numpy()
    return table.reshape(27, 27)[:26, :26]


class TextLike:
    """What the battery gives for ordinary writing, by encoding and length.

    ``pairs`` counts adjacent letters.  For each encoding the logarithm of the
    battery's sum has a mean and a deviation at each of `LENGTHS`."""

    def __init__(self, pairs: np.ndarray):
        rng = np.random.default_rng(5)
        chain = pairs + 0.01
        steps = np.cumsum(chain / chain.sum(1, keepdims=True), axis=1)
        letter = np.minimum(np.searchsorted(np.cumsum(chain.sum(1)) / chain.sum(), rng.random(DRAWS)), 25)
        written = []
        for _ in range(LENGTHS[-1]):
            written.append(letter)
            letter = np.minimum((steps[letter] < rng.random(DRAWS)[:, None]).sum(1), 25)
        letters = np.stack(written, 1)
        self.mean, self.deviation = np.zeros((2, len(ENCODINGS), len(LENGTHS)))
        for e, alphabet in enumerate(ENCODINGS):
            symbols = self._encoded(letters, alphabet, rng)
            for k, length in enumerate(LENGTHS):
                sums = np.log(battery(symbols[:, :length], alphabet) + 1)
                self.mean[e, k], self.deviation[e, k] = sums.mean(), max(sums.std(), 1e-3)

    @staticmethod
    def _encoded(letters: np.ndarray, alphabet: str, rng: np.random.Generator) -> np.ndarray:
        """Writing in an alphabet: capitals and other symbols strewn in evenly, letters it lacks replaced by those it has."""
        cases = [c for c in (LOWER, UPPER) if c[0] in alphabet]
        places = np.array([[alphabet.find(c) for c in case] for case in cases])
        for row in places:
            row[row < 0] = np.resize(row[row >= 0], (row < 0).sum())
        symbols = places[rng.integers(len(cases), size=letters.shape), letters]
        others = np.array([i for i, c in enumerate(alphabet) if not c.isalpha()])
        if len(others):
            strewn = rng.random(letters.shape) < len(others) / len(alphabet)
            symbols[strewn] = rng.choice(others, strewn.sum())
        return symbols

    def log_chance(self, token: str) -> float | None:
        """Logarithm of the chance that writing looks as random as ``token``; None for plain numbers."""
        if token.isdigit():
            return None
        used = set(token)
        e = next(i for i, alphabet in enumerate(ENCODINGS) if used <= set(alphabet))
        alphabet = ENCODINGS[e]
        total = battery(np.array([[alphabet.index(c) for c in token]]), alphabet)[0]
        if total > PASSES:
            return 0.0
        length = min(len(token), LENGTHS[-1])
        mean, deviation = (np.interp(length, LENGTHS, t[e]) for t in (self.mean, self.deviation))
        return math.log(max(upper_tail((mean - math.log(total + 1)) / deviation)[0], math.exp(-LEAST_LOG)))


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything that has a credential's shape, by start."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), kind, m.end()) for kind, shape in ((1, ACCESS_KEY), (2, HEX_DIGITS)) for m in shape.finditer(text)]
    return sorted(found)


def other_tokens(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the long tokens that touch nothing already found."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    return [(a, b) for a, b in tokens if not any(start < b and a < end for start, _, end in known)] if known else tokens


def significant(df: DataFrame, writing: TextLike, false_share: float = FALSE_SHARE) -> float:
    """Largest log-chance that still counts as a find, by the Benjamini-Hochberg procedure over all distinct tokens."""
    shipped = df.sparkSession.sparkContext.broadcast(writing)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = {t[a:b] for text in batch["text"] if (t := text.as_py()) for a, b in other_tokens(t, known_shapes(t))}
            chances = [(t, c) for t in sorted(tokens) if (c := shipped.value.log_chance(t)) is not None]
            names = [int.from_bytes(hashlib.blake2b(t.encode(), digest_size=8).digest(), "big", signed=True) for t, _ in chances]
            yield pa.RecordBatch.from_pydict({"token": pa.array(names, pa.int64()), "step": pa.array([math.ceil(c * STEPS) for _, c in chances], pa.int64())})

    tested = df.select("text").mapInArrow(test, "token long, step long").distinct().groupBy("step").count().orderBy("step").toArrow()
    if not tested.num_rows:
        return -math.inf
    step, found = tested["step"].to_numpy() / STEPS, np.cumsum(tested["count"].to_numpy())
    passed = np.flatnonzero(np.exp(step) <= false_share * found / found[-1])
    return float(step[passed[-1]]) if len(passed) else -math.inf


def find_secrets(df: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets in every text of ``df(doc_id, text)``.

    Returns ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` by
    start, then kind; places count characters (code points), ends are
    exclusive.  Kinds are ``assign``, ``access`` and ``hex`` for known shapes
    and ``random`` for tokens that pass the randomness tests; at most about
    ``false_share`` of the latter are ordinary words.  Null and empty texts
    hold none; rows with null or repeated ids are treated like any others.
    The table is read three times.
    """
    texts = spread_for_cpu(df.select("doc_id", "text"))
    writing = TextLike(letter_pairs(texts))
    limit = significant(texts, writing, false_share)
    shipped = df.sparkSession.sparkContext.broadcast(writing)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                t = text.as_py() or ""
                known = known_shapes(t)
                more = []
                if limit > -math.inf:
                    chances = [(a, b, shipped.value.log_chance(t[a:b])) for a, b in other_tokens(t, known)]
                    more = [(a, 3, b) for a, b, c in chances if c is not None and math.ceil(c * STEPS) / STEPS <= limit]
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + more)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    doc_id = df.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {doc_id}, secrets array<struct<kind string, start long, end long>>")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, a digest of those, and all places as text."""
    found = find_secrets(narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), count("random").alias("n_random"),
    )
