"""Toxicity scores from a weighted finite-state grammar over clauses.

Three machines work one after another:

* the lexicon, an Aho-Corasick automaton over word beginnings, finds insults
  and threats in a text;
* the tagger turns the words of a clause that holds one into the symbols of
  the grammar: insult, suspect, threat, target, negation, report, other;
* the clause machine reads those symbols and ends in the clause's kind, such
  as an insult aimed at someone, a negated one, or one that is only reported.

Each kind of clause has a weight; a text's score is the logistic function of
the weighted counts.  Words are never scored alone: the same insult counts
differently when it is denied or quoted.

The built-in word lists cover English, German, French and Spanish.  `learn`
adds the insults of a labelled collection and fits the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import fold, narrow, read

# Word beginnings; a trailing space marks a whole word.
INSULTS = """
idiot moron stupid loser scum trash clown pathetic worthless disgusting dumbass imbecile
trottel dummkopf arschloch abschaum versager vollidiot
crétin imbécile connard ordure débile minable
imbécil estúpid gilipollas escoria patétic inútil
""".split()
THREATS = """
kill murder strangle destroy stab
umbringen töten vernichten
tuer détruire étrangler
matar destruir estrangular
""".split()
TARGETS = """
you your you're youre yourself he she they them him her his their everyone people
du dich dir dein deine ihr euch sie er
tu toi te vous ton ta votre il elle ils elles
tú ti usted ustedes tus él ella ellos ellas
""".split()
NEGATIONS = """
not no never isn't aren't wasn't don't nobody
nicht kein keine keinen niemals
ne pas jamais aucun aucune
nunca jamás ningún ninguna
""".split()
REPORTS = """
said says called calls wrote reported claims claimed quoted according
sagte sagt nannte schrieb behauptete
dit disait appelé écrit affirme
dijo dice llamó escribió afirma
""".split()

KINDS = ("suspect", "insult", "aimed insult", "threat", "aimed threat", "negated", "reported")
#: Weights before any labels are seen: bias first, then one for each kind.
PRIOR = (-3.0, 1.0, 4.0, 5.0, 3.0, 5.0, 0.5, 1.0)
CLAUSE_ENDS = ".!?;:\n"
# Labelled texts of each class to learn from, about.
SAMPLE = 2000
# Log-likelihood ratio from which a word beginning counts as a mark of toxic texts.
EVIDENCE = 10.5
FOLDS = 5


def machine() -> dict[tuple[str, str], str]:
    """Transitions of the clause machine; a missing one stays in its state.

    A state names what was read: threats outrank insults, a negation or a
    report before the attack changes its kind, a target may stand anywhere."""
    step = {("start", "negation"): "denied", ("start", "report"): "quoted", ("start", "target"): "someone",
            ("someone", "negation"): "denied", ("someone", "report"): "quoted"}
    step |= {("start", "suspect"): "suspect", ("someone", "suspect"): "aimed suspect", ("suspect", "target"): "aimed suspect"}
    for attack in ("insult", "threat"):
        step |= {("suspect", attack): attack, ("aimed suspect", attack): f"aimed {attack}"}
        step |= {("start", attack): attack, ("someone", attack): f"aimed {attack}", ("denied", attack): "negated",
                 ("quoted", attack): "reported", (attack, "target"): f"aimed {attack}"}
    return step | {("insult", "threat"): "threat", ("aimed insult", "threat"): "aimed threat"}


class Grammar:
    """The machines with their word lists and weights."""

    def __init__(self, learned: dict[str, str] | None = None, weights: tuple[float, ...] = PRIOR):
        self.learned, self.weights = learned or {}, weights
        self.step = machine()
        self.tags = dict.fromkeys(REPORTS, "report") | dict.fromkeys(NEGATIONS, "negation") | dict.fromkeys(TARGETS, "target")
        self.attacks = dict.fromkeys(THREATS, "threat") | dict.fromkeys(INSULTS, "insult") | self.learned
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def lexicon(self):
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for start, tag in self.attacks.items():
                self.automaton.add_word(" " + start, (tag, len(start)))
            self.automaton.make_automaton()
        return self.automaton

    def clause_kind(self, symbols: list[str]) -> str:
        state = "start"
        for symbol in symbols:
            state = self.step.get((state, symbol), state)
        # A target tells nothing about a word that is no attack by itself.
        return "suspect" if state == "aimed suspect" else state

    def count(self, text: str | None) -> list[int]:
        """How many clauses of each kind the text has."""
        counts = dict.fromkeys(KINDS, 0)
        # One space before every word and after the last, one character for each of the text.
        flat = " " + regex.sub(r"[^\p{L}\p{M}\p{N}'’]", " ", (text or "").lower()) + " "
        found = {end - length + 1: tag for end, (tag, length) in self.lexicon().iter(flat)}
        if found:
            ends = [-1, *[m.start() for m in regex.finditer("[" + CLAUSE_ENDS + "]", (text or "").lower())], len(flat)]
            clause = np.searchsorted(ends, np.fromiter(found, int, len(found)) - 1)
            for at in np.unique(clause).tolist():
                start, stop = ends[at - 1] + 2, ends[at] + 1
                words = [(start + m.start(), m[0]) for m in regex.finditer(r"\S+", flat[start:stop])]
                kind = self.clause_kind([found.get(i) or self.tags.get(w, "other") for i, w in words])
                if kind in counts:
                    counts[kind] += 1
        return list(counts.values())

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that a text with these clause counts is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + np.log1p(counts) @ np.array(self.weights[1:]), -30, 30)))


def clause_counts(df: DataFrame, grammar: Grammar, *kept: str) -> DataFrame:
    """Columns ``kept``, the counts of clause kinds and the ``score`` of each text."""
    types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([grammar.count(t.as_py()) for t in batch["text"]], np.int32).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], pa.array(list(counts), pa.list_(pa.int32())), pa.array(grammar.score(counts))],
                [*kept, "clauses", "score"],
            )

    return df.select(*kept, *({"text"} - set(kept))).mapInArrow(run, f"{types}, clauses array<int>, score double")


def learn_insults(labelled: DataFrame) -> dict[str, str]:
    """Word beginnings that mark the toxic texts of ``labelled(doc_id, text, toxic)``, with their tags.

    A beginning counts as often as it has different texts and different words
    before it, whichever is less: neither copies of one text nor one long text
    prove anything.  Beginnings have 4 letters or more (a space marks the end
    of a word) and must pass a likelihood-ratio test; of nested ones the most
    telling is taken.  Those that other texts use as well are only suspects.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}\p{N}'’]+)"), F.lit(1))
    pairs = labelled.select("doc_id", "toxic", words.alias("words")).select(
        "doc_id", "toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("p")
    )
    pairs = pairs.select("doc_id", "toxic", "p.word", "p.before").where("length(word) between 4 and 40").distinct()
    starts = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(8))), lambda k: F.substring("word", F.lit(1), k))
    counts = (
        pairs.select("doc_id", "toxic", "before", F.explode(F.concat(starts, F.array(F.concat("word", F.lit(" "))))).alias("start"))
        .groupBy("start", "toxic").agg(F.least(F.countDistinct("doc_id"), F.countDistinct("before")).alias("n"))
        .groupBy("start").agg(F.sum(F.col("n") * F.col("toxic")).alias("hits"), F.sum("n").alias("n"))
    )
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    base = totals[1] / (totals[0] + totals[1])
    share = (F.col("hits") + 0.01) / (F.col("n") + 0.02)
    evidence = F.col("hits") * F.log(share / base) + (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))
    found = counts.where((F.col("hits") >= 5) & (share > base)).withColumn("evidence", evidence).where(F.col("evidence") > EVIDENCE)
    chosen: dict[str, str] = {}
    for row in sorted(found.collect(), key=lambda r: (-round(r.evidence, 3), -len(r.start), r.start)):
        if not any(row.start.startswith(c) or c.startswith(row.start) for c in chosen):
            chosen[row.start] = "insult" if row.hits >= 0.95 * row.n else "suspect"
    return chosen


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held towards the prior weights."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    prior = np.array(PRIOR)
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.3 * (w - prior)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(w)), slope)
    return tuple(w.tolist())


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grammar:
    """Grammar fitted to about ``sample`` texts of each class from the labelled ``documents``.

    Rows of the held-out fold and rows without a label are left out.  Without
    labels of both classes the built-in lists and weights are used.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(fold(F.col("doc_id"), FOLDS) != 0)
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Grammar()
    share = F.when(F.col("toxic") == 1, min(1.0, sample / totals[1])).otherwise(min(1.0, sample / totals[0]))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null").persist()
    grammar = Grammar(learn_insults(texts))
    seen = clause_counts(texts, grammar, "toxic").select("toxic", "clauses").toArrow().to_pandas()
    texts.unpersist()
    if seen["toxic"].nunique() == 2:
        # Classes are sampled at different rates; the bias is put right for that.
        weights = fit_weights(np.array(seen["clauses"].tolist(), float), seen["toxic"].to_numpy(float))
        shift = math.log(min(1.0, sample / totals[1]) / min(1.0, sample / totals[0]))
        grammar = Grammar(grammar.learned, (weights[0] - shift, *weights[1:]))
    return grammar


def keep_clean(df: DataFrame, grammar: Grammar, limit: float = 0.5) -> DataFrame:
    """Rows of ``df``, with all its columns, whose ``text`` scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([grammar.count(t.as_py()) for t in batch["text"]], np.int32).reshape(-1, len(KINDS))
            yield batch.filter(pa.array(grammar.score(counts) < limit))

    return df.mapInArrow(run, df.schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document; null and empty texts score like texts without attacks."""
    documents = narrow(read(spark, data_dir, "documents"), doc_id="doc_id", text="text")
    grammar = learn(documents, narrow(read(spark, data_dir, "labels"), doc_id="doc_id", toxic="toxic"))
    return clause_counts(documents, grammar, "doc_id").select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses"
    )
