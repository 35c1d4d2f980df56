"""Reject toxic and junk documents with a classifier trained on weak labels.

Labellers vote on documents: annotators where a table of their labels covers a document, and
heuristics on capitals, symbols, repetition and insults everywhere. Each may reject, keep or
abstain. Expectation-maximisation estimates from all documents how often each labeller votes
which way on good, junk and toxic documents, and from that the chance that a document is bad.
These chances are the labels for a linear scorer over hashed features: words, their beginnings, what
trails them, and the style of the text. The scorer then judges every document.

A document is rejected when the scorer finds it more likely bad than good. Null and empty texts
have no word to count against them. Without any vote to reject, nothing is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import hashed_share, stored, text_or_empty

#: Documents that the scorer is fitted on, annotated ones first.
TRAINING_DOCUMENTS = 10_000
FEATURE_BITS = 18
#: A feature counts from this many training documents on, and if it is this much likelier (log
#: odds) in bad documents. Only evidence against a document counts, so long texts gain nothing.
LEAST_DOCUMENTS, LEAST_LOG_ODDS = 8, 1.0
PASSES, STEP = 100, 0.1
#: Words whose weights a task remembers.
KNOWN_WORDS = 150_000

#: Votes of heuristics, and of annotators, who tell junk from toxic documents.
KEEP, REJECT, ABSTAIN = 0, 1, 2
JUNK, TOXIC, UNREAD = 1, 2, 3
#: Words used to insult people.
INSULTS = re.compile(
    r"\b(?:idiot|moron|stupid|loser|scum|pathetic|worthless|disgusting|trash|clown|dumb|imbecile|"
    r"abschaum|trottel|vollidiot|connard|imbécile|ordure|estúpido|imbécil|basura)\b", re.I
)
MARKS = ".,;:!?\"'()|#%$&*"

_PLAIN = [chr(i) for i in range(0x250)] + ["a"]
CAPITAL = np.array([c.isupper() for c in _PLAIN])
SYMBOL = np.array([not c.isalnum() and not c.isspace() for c in _PLAIN])


def style(text: str) -> tuple[float, float, float, float, int]:
    """Shares of capitals and symbols among characters, of repeated words and lines, and words."""
    if not text:
        return 0.0, 0.0, 0.0, 0.0, 0
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 0x250)
    words, lines = text.split(), text.split("\n")
    return (
        float(CAPITAL[codes].mean()), float(SYMBOL[codes].mean()),
        1 - len(set(words)) / max(1, len(words)), 1 - len(set(lines)) / len(lines), len(words),
    )


def heuristic_votes(text: str) -> str:
    """One digit per heuristic."""
    capitals, symbols, repeated, lines, words = style(text)

    def vote(value: float, keep: float, reject: float) -> int:
        return REJECT if value >= reject else KEEP if value < keep else ABSTAIN

    votes = (
        vote(capitals, 0.1, 0.3), vote(symbols, 0.06, 0.1),
        vote(repeated, 0.5, 0.65) if words >= 20 else ABSTAIN,
        vote(lines, 0.2, 0.4), REJECT if INSULTS.search(text) else ABSTAIN,
    )
    return "".join(map(str, votes))


def estimate(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance of being bad for each distinct pattern of votes, by expectation-maximisation.

    Patterns have the annotators' vote, then one digit per heuristic, and weigh as many documents
    as show them. The model has the shares of good, junk and toxic documents and, for each
    labeller, the chances of its votes on each kind. It starts from annotators who are nearly
    always right, style heuristics that tell junk and an insult heuristic that tells toxic texts;
    these beliefs also count as a few documents in every round. Annotators do not choose what
    they read, so a document they left unread says nothing.
    """
    votes = np.array([[int(v) for v in p] for p in patterns])
    labellers = np.arange(votes.shape[1])
    usual, odd = [0.55, 0.05, 0.4, 0], [0.2, 0.4, 0.4, 0]
    belief = np.repeat(np.array([usual, odd, usual])[:, None], len(labellers), axis=1)
    belief[:, -1] = [[0, 0.02, 0.98, 0], [0, 0.05, 0.95, 0], [0, 0.6, 0.4, 0]]
    belief[:, 0, :3] = np.full((3, 3), 0.001) + 0.997 * np.eye(3)
    belief[:, 0, UNREAD] = 1
    chance, share = belief, np.array([0.8, 0.1, 0.1])
    for _ in range(rounds):
        logs = np.log(np.maximum(chance[:, labellers, votes], 1e-12)).sum(axis=2) + np.log(share)[:, None]
        kinds = np.exp(logs - logs.max(axis=0))
        kinds /= kinds.sum(axis=0)
        share = np.maximum((kinds * counts).sum(axis=1) / counts.sum(), 1e-4)
        chance = 200 * belief
        for kind in range(3):
            for i in labellers:
                chance[kind, i] += np.bincount(votes[:, i], kinds[kind] * counts, 4)
        chance[:, 0, UNREAD] = 0
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, 0, UNREAD] = 1
    return 1 - kinds[0]


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, its first 4 and 5 letters, and marks behind it."""
    core = word.strip(MARKS).lower()
    tail = word[len(word.rstrip(MARKS)) :]
    names = [core]
    if len(tail) > 1:
        names.append(f"#{tail}")
    names += [f"{core[:n]}~" for n in (4, 5) if len(core) > n]
    return [crc32(n.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for n in names]


def style_features(text: str) -> list[int]:
    capitals, symbols, repeated, lines, words = style(text)
    names = (
        f"capitals {min(9, int(capitals * 20))}", f"symbols {min(12, int(symbols * 50))}",
        f"repeated {int(repeated * 10)} of {int(log2(max(1, words)))}", f"repeated {int(repeated * 10)}",
        f"lines {int(lines * 10)}",
    )
    return [crc32(n.encode()) >> (32 - FEATURE_BITS) for n in names]


def features(text: str) -> np.ndarray:
    found = style_features(text)
    for word in set(text.split()):
        found += word_features(word)
    return np.array(found, np.int32)


@dataclass
class Scorer:
    """Weights by hashed feature, and a bias; a positive score means bad."""

    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.words: dict[str, float] = {}

    def score(self, text: str) -> float:
        words = set(text.split())
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        known = self.words
        for word in words.difference(known):
            known[word] = float(self.weights[word_features(word)].sum())
        return self.bias + float(self.weights[style_features(text)].sum()) + sum(map(known.__getitem__, words))


def fit(rows: list[np.ndarray], bad: np.ndarray) -> Scorer:
    """Logistic regression on features scaled by their log odds, with adaptive steps."""
    size = 1 << FEATURE_BITS
    if not len(rows) or bad.sum() < 0.5:
        return Scorer(np.zeros(size), -1.0)
    among_bad, among_good = np.zeros(size), np.zeros(size)
    for found, chance in zip(rows, bad):
        once = np.unique(found)
        among_bad[once] += chance
        among_good[once] += 1 - chance
    odds = np.log((among_bad + 0.5) / (bad.sum() + 1)) - np.log((among_good + 0.5) / ((1 - bad).sum() + 1))
    odds[(among_bad + among_good < min(LEAST_DOCUMENTS, len(rows) / 200)) | (odds < LEAST_LOG_ODDS)] = 0
    rows = [found[odds[found] != 0] for found in rows]
    flat = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(found) for found in rows])
    value = odds[flat]
    weights, squares = np.zeros(size), np.full(size, 1e-8)
    bias = bias_squares = 1e-8
    for _ in range(PASSES):
        score = np.bincount(row, weights[flat] * value, len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad) / len(rows)
        slope = np.bincount(flat, error[row] * value, size) + 1e-4 * weights / len(rows)
        squares += slope**2
        weights -= STEP * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= STEP * error.sum() / np.sqrt(bias_squares)
    return Scorer(weights * odds, float(bias))


def _per_text(documents: DataFrame, function, kind: pa.DataType, name: str, sql_type: str) -> DataFrame:
    """``doc_id`` and a value computed from each text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(map(function, batch.column(1).to_pylist()), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", name])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(apply, f"doc_id long, {name} {sql_type}")


def train(documents: DataFrame, labels: DataFrame) -> Scorer:
    """Fit the scorer. ``labels`` has annotators' ``doc_id``, ``quality`` (0 is bad) and ``toxic``.

    The driver sees one row per pattern of votes and the features of the training documents.
    """
    told = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, JUNK).otherwise(KEEP)).alias("told")
    )
    votes = _per_text(documents, heuristic_votes, pa.string(), "votes", "string").join(told, "doc_id", "left")
    votes = stored(
        votes.select("doc_id", F.concat(F.coalesce("told", F.lit(UNREAD)).cast("string"), "votes").alias("votes")),
        "votes",
    )
    patterns = votes.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return fit([], np.zeros(0))
    bad = estimate([p.votes for p in patterns], np.array([p["count"] for p in patterns], float))
    chances = dict(zip([p.votes for p in patterns], bad))

    unread = F.col("votes").startswith(str(UNREAD))
    read = sum(p["count"] for p in patterns if not p.votes.startswith(str(UNREAD)))
    others = sum(p["count"] for p in patterns) - read
    room = max(0, TRAINING_DOCUMENTS - read)
    wanted = F.when(unread, hashed_share(room, others, "doc_id")).otherwise(hashed_share(TRAINING_DOCUMENTS, read, "doc_id"))
    chosen = votes.where(F.col("doc_id").isNotNull() & wanted).orderBy(unread, F.xxhash64("doc_id"), "doc_id")
    chosen = stored(chosen.limit(TRAINING_DOCUMENTS).dropDuplicates(["doc_id"]), "training-documents")
    texts = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
    coded = _per_text(texts, lambda t: features(t).tobytes(), pa.binary(), "features", "binary")
    rows = coded.join(F.broadcast(chosen), "doc_id").select("features", "votes").orderBy("doc_id").toArrow()
    return fit(
        [np.frombuffer(f, np.int32) for f in rows.column("features").to_pylist()],
        np.array([chances[v] for v in rows.column("votes").to_pylist()]),
    )


def scored(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` of every row; above 0 the document is more likely bad than good."""
    return _per_text(documents, scorer.score, pa.float64(), "score", "double")


def accepted(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of ``documents`` that the scorer does not reject, with all columns. Only texts go to
    Python, and only scores come back."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(scorer.score, texts.to_pylist()), pa.float64())

    return documents.where(score(text_or_empty()) <= 0)
