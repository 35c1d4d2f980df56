"""Score texts with a log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a word's class from the classes before it: each of the last words adds its
vector, weighed by place, and the sum is multiplied with the vectors of all classes. The commonest
words are classes of their own; the others share classes by their last letters, and within a class
the chance of a word follows its count. So chances add up to one over all words and one unknown
word in each shared class.

Every training text is read once. Training goes in turns, each over its own share of the texts:
tasks train copies of the model on their rows, and the copies' average starts the next turn. For
training, true words are told from words drawn at random by frequency; for scores, chances are
normalised over all classes. Counts of common words are sent to all tasks, a bounded number; the
other words meet their counts in a join.

A token is a run of characters other than space and the control characters 9 to 13, with A-Z
lower-cased, or the end of a text. Null texts count as empty and hold only the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored, text_or_empty
from quarterdeck.llm.words import numbered_words, word_hashes

GAPS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
END = b"\n"
#: Words with a class of their own, classes of other words, and words whose counts all tasks hold.
COMMON, SHARED, LISTED = 384, 128, 1 << 18
LONGEST_LISTED = 64
CONTEXT, WIDTH = 5, 16
NOISE, BATCH, STEP_SIZE = 32, 2048, 0.2
#: Tokens whose chances are normalised at a time.
SCORED = 512
TURNS = 4
BATCH_BYTES = 1 << 23
#: Values of the model that one row holds while copies are averaged.
ROW_VALUES = 64


def tokens(texts: list[bytes]) -> tuple[np.ndarray, pa.BinaryArray]:
    """The tokens of all texts as numbers, and the distinct tokens. The end has number 0."""
    line, words = numbered_words(b"\n " + b" \n ".join(t.lower().translate(GAPS) for t in texts) + b" \n")
    return line[1:], pc.binary_slice(words, 0, -1)


def shared_classes(words: pa.BinaryArray) -> np.ndarray:
    """Class among the shared ones, by a word's last three bytes."""
    return (word_hashes(pc.binary_slice(words, -3)) % np.uint64(SHARED)).astype(np.int64)


@dataclass
class Vocabulary:
    """Listed words, ordered by hash, with their counts and classes, and the chance of each class."""

    words: pa.BinaryArray
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    chances: np.ndarray
    #: For every class, log10 of what a count + 1 is divided by to give the chance within the class.
    within: np.ndarray

    def find(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of words, and their counts, -1 for those not listed."""
        hashes = word_hashes(words)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        listed = (self.hashes[at] == hashes) & pc.equal(self.words.take(pa.array(at)), words).to_numpy(zero_copy_only=False)
        classes = np.where(listed, self.classes[at], COMMON + shared_classes(words))
        return classes, np.where(listed, self.counts[at], -1)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """From ``word``, ``shared`` and ``n``. The driver sees a bounded number of words and one row per
    shared class."""
    short = counts.where(F.octet_length("word") <= LONGEST_LISTED)
    # Words are listed from the commonest down, by steps of their count, as long as all of a step fit in.
    step, least, listed = F.floor(F.log2("n") * 8), 1 << 20, 0
    for row in short.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        listed += row.words
        if listed > LISTED:
            break
        least = row.step
    chosen = short.where((step >= least) | (F.col("word") == END))
    top = chosen.orderBy(F.col("word") != END, F.desc("n"), "word").toArrow().combine_chunks()
    words, n = top["word"].combine_chunks(), top["n"].to_numpy()
    if not len(words):
        words, n = pa.array([END]), np.zeros(1, np.int64)
    order = np.lexsort((-n, np.arange(len(n)) > 0))
    classes = COMMON + shared_classes(words)
    own = order[:COMMON]
    sums = np.zeros((2, COMMON + SHARED))
    for row in counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sums[:, COMMON + row.shared] = row.n, row.words + 1
    sums[1, COMMON:] = np.maximum(sums[1, COMMON:], 1)
    np.subtract.at(sums[0], classes[own], n[own])
    if len(top):
        np.subtract.at(sums[1], classes[own], 1)
    classes[own] = np.arange(len(own))
    sums[0, : len(own)] = n[own]
    within = np.log10(np.maximum(sums.sum(axis=0), 1))
    within[:COMMON] = 0
    chances = sums[0] + 0.5
    by_hash = np.argsort(word_hashes(words))
    return Vocabulary(
        words.take(pa.array(by_hash)), word_hashes(words)[by_hash], n[by_hash], classes[by_hash],
        chances / chances.sum(), within,
    )


@dataclass
class LogBilinear:
    """Vectors of classes as context and as target, biases, weights of places, and the sums of squared
    slopes that set the step sizes."""

    values: np.ndarray
    squares: np.ndarray
    classes: int = COMMON + SHARED

    @classmethod
    def start(cls, chances: np.ndarray, seed: int = 1) -> "LogBilinear":
        """A model that gives every class its chance, whatever comes before."""
        context = np.random.default_rng(seed).normal(0, 0.3, (len(chances), WIDTH))
        parts = (context, np.zeros((len(chances), WIDTH)), np.log(chances), np.ones((CONTEXT, WIDTH)))
        values = np.concatenate([p.ravel() for p in parts])
        return cls(values.astype(np.float32), np.full(len(values), 1e-3, np.float32), len(chances))

    def parts(self, values: np.ndarray) -> list[np.ndarray]:
        size = self.classes * WIDTH
        return [
            values[:size].reshape(-1, WIDTH), values[size : 2 * size].reshape(-1, WIDTH),
            values[2 * size : 2 * size + self.classes], values[2 * size + self.classes :].reshape(CONTEXT, WIDTH),
        ]

    def train(self, line: np.ndarray, before: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> None:
        """Learn to tell the classes in ``line`` from noise, given the classes ``before`` each."""
        context, target, bias, places = self.parts(self.values)
        noise_logs = np.log(NOISE * chances).astype(np.float32)
        draws = np.minimum(np.searchsorted(np.cumsum(chances), rng.random((-(-len(line) // BATCH), NOISE))), self.classes - 1)
        slopes = np.zeros_like(self.values)
        d_context, d_target, d_bias, d_places = self.parts(slopes)
        for begin, noise in zip(range(0, len(line), BATCH), draws):
            true, seen = line[begin : begin + BATCH], before[:, begin : begin + BATCH]
            vectors = context[seen]
            sums = (vectors * places[:, None]).sum(axis=0)
            right = np.einsum("tw,tw->t", sums, target[true]) + (bias - noise_logs)[true]
            wrong = sums @ target[noise].T + (bias - noise_logs)[noise]
            right = -1 / (1 + np.exp(np.minimum(right, 30)))
            wrong = 1 / (1 + np.exp(-np.maximum(wrong, -30)))
            down = right[:, None] * target[true] + wrong @ target[noise]
            weighed = right[:, None] * sums
            # Slopes of context vectors are summed by class and place before they are weighed.
            spots = (seen + np.arange(CONTEXT)[:, None] * self.classes).ravel()
            for w in range(WIDTH):
                d_target[:, w] = np.bincount(true, weighed[:, w], self.classes)
                by_place = np.bincount(spots, np.tile(down[:, w], CONTEXT), CONTEXT * self.classes)
                d_context[:, w] = places[:, w] @ by_place.reshape(CONTEXT, -1)
            np.add.at(d_target, noise, wrong.T @ sums)
            d_bias[:] = np.bincount(true, right, self.classes) + np.bincount(noise, wrong.sum(axis=0), self.classes)
            d_places[:] = np.einsum("ctw,tw->cw", vectors, down)
            slopes /= len(true)
            self.squares += slopes**2
            self.values -= STEP_SIZE * slopes / np.sqrt(self.squares)

    def logs(self, line: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of the chance of every class in ``line``."""
        context, target, bias, places = self.parts(self.values)
        weighed = context * places[:, None]
        target = np.column_stack([target, bias])
        across, every = np.ascontiguousarray(target.T), np.ones(self.classes, np.float32)
        out = np.empty(len(line))
        for begin in range(0, len(line), SCORED):
            true, seen = line[begin : begin + SCORED], before[:, begin : begin + SCORED]
            sums = np.ones((len(true), WIDTH + 1), np.float32)
            sums[:, :WIDTH] = weighed[0][seen[0]]
            for place in range(1, CONTEXT):
                sums[:, :WIDTH] += weighed[place][seen[place]]
            scores = sums @ across
            top = max(0.0, float(scores.max()) - 60)  # keeps the sum in range
            if top:
                scores -= top
            np.exp(scores, out=scores)
            out[begin : begin + SCORED] = np.einsum("tw,tw->t", sums, target[true]) - top - np.log(scores @ every)
        return out / np.log(10)


def contexts(classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The classes 1, 2, ... places before each token; before a text's start, the class of the end."""
    end = classes[ends[0]] if len(ends) else 0
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(classes)) - np.repeat(starts, ends - starts + 1)
    out = np.full((CONTEXT, len(classes)), end)
    for i in range(CONTEXT):
        out[i, i + 1 :] = np.where(place[i + 1 :] > i, classes[: len(classes) - i - 1], end)
    return out


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.Table]:
    """Rows in parts that hold about ``BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < len(sizes):
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + BATCH_BYTES)))
            yield batch.slice(begin, end - begin)
            begin = end


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, its class among the shared ones, and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_batches(batches):
            line, words = tokens(part.column("text").to_pylist())
            counts = pa.array(np.bincount(line, minlength=len(words)))
            yield pa.RecordBatch.from_arrays([words, pa.array(shared_classes(words)), counts], ["word", "shared", "n"])

    return texts.select("text").mapInArrow(count, "word binary, shared long, n long").groupBy("word", "shared").agg(
        F.sum("n").alias("n")
    )


def averaged(copies: DataFrame, size: int) -> np.ndarray | None:
    """The average of vectors that come in rows of ``ROW_VALUES``, weighed by ``weight``."""
    names = [f"v{i}" for i in range(ROW_VALUES)]
    means = copies.groupBy("row").agg(*[(F.sum(F.col(n) * F.col("weight")) / F.sum("weight")).alias(n) for n in names])
    rows = means.orderBy("row").toArrow()
    return np.column_stack([rows[n].to_numpy() for n in names]).ravel()[:size] if rows.num_rows else None


def trained(texts: DataFrame, known: Vocabulary) -> LogBilinear:
    """Train on ``text`` in turns; rows are dealt to turns by hash."""
    model = LogBilinear.start(known.chances)
    size = 2 * len(model.values)
    schema = "row int, weight double, " + ", ".join(f"v{i} double" for i in range(ROW_VALUES))
    context = texts.sparkSession.sparkContext
    for turn in range(TURNS):
        shared = context.broadcast((model, known))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, known = shared.value
            model = replace(model, values=model.values.copy(), squares=model.squares.copy())
            rng, seen = np.random.default_rng(turn), 0
            for part in text_batches(batches):
                line, words = tokens(part.column("text").to_pylist())
                classes = known.find(words)[0][line]
                model.train(classes, contexts(classes, np.flatnonzero(line == 0)), known.chances, rng)
                seen += len(line)
            if seen:
                values = np.concatenate([model.values, model.squares])
                rows = np.pad(values, (0, -len(values) % ROW_VALUES)).reshape(-1, ROW_VALUES)
                columns = [pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(np.full(len(rows), float(seen)))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, rows.T.astype(float))], ["row", "weight", *(f"v{i}" for i in range(ROW_VALUES))])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(TURNS)) == turn).select("text")
        values = averaged(part.mapInArrow(learn, schema), size)
        if values is not None:
            values = values.astype(np.float32)
            model = replace(model, values=values[: size // 2], squares=values[size // 2 :])
    return model


def text_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not held out, and score all: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (by counts
    alone) and ``score`` (by the model), both log10 of the text's probability.

    Repeated rows are scored and counted apiece. An empty table gives an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().cast("binary").alias("text"),
    )
    training = texts.where(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast((trained(training, known), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        for part in text_batches(batches):
            line, words = tokens(part.column("text").to_pylist())
            ends = np.flatnonzero(line == 0)
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            classes, found = (values[line] for values in known.find(words))
            logs = np.log10(np.maximum(found, 0) + 1)
            model_logs = model.logs(classes, contexts(classes, ends)) - known.within[classes]
            rare = classes >= COMMON
            other = np.flatnonzero(found < 0)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text[other], minlength=len(ends)))])
            sums = (
                np.bincount(text), np.bincount(text, found > 0).astype(np.int64), np.bincount(text, logs),
                np.bincount(text, model_logs + logs * rare),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), words.take(pa.array(line[other])))],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "others"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, others array<binary>"
    rows = stored(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    met = rows.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word")
    met = met.groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + F.lit(1.0))).alias("met_logs"))
    both = rows.drop("others").join(met, "row", "left").withColumns(
        {"met": F.coalesce("met", F.lit(0)), "met_logs": F.coalesce("met_logs", F.lit(0.0))}
    )
    return both.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("met")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("met_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.col("met_logs")).alias("score"),
    )
