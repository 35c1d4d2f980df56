"""Find credentials in texts: fixed patterns, and strings that look random.

Patterns find assignments of passwords and keys, cloud access keys and long hex strings. Beside
them, every other long run of key characters is scored by two character Markov models, one of
random strings and one of ordinary identifiers; a run is reported when the log-likelihood ratio
says random. All steps are SQL expressions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import hashed_share, text_or_empty

#: Kinds in order, each with its pattern. Access keys need 16 and hex strings 32 characters.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
VALUE_LENGTH = 8
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Runs that ordinary samples are taken from, and words that identifiers are made of.
ORDINARY, NAME_WORD = r"[A-Za-z0-9+/_=-]{6,}", r"[A-Za-z]{3,12}"
SAMPLE_DOCUMENTS = 500
#: Values that are summed in one go, see ``running_sums``.
SUMMED = 128
#: Log-likelihood ratio from which a run counts as random.
RANDOM_FROM = 12.0
CLASSES = 54


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, with the value computed once however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def running_sums(values: Column) -> Column:
    """For every place of an array of integers, the sum up to it. Sums grow in blocks, since each
    step copies the block that it extends."""

    def extend(start: Column, block: Column) -> Column:
        first = F.slice(F.array(start), 1, 0)
        return F.aggregate(block, first, lambda sums, v: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), start) + v))

    def summed(values: Column) -> Column:
        count = F.floor((F.size(values) + SUMMED - 1) / SUMMED).cast("int")
        blocks = F.transform(
            F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")),
            lambda i: F.slice(values, (i - 1) * SUMMED + 1, F.lit(SUMMED)),
        )
        totals = lambda b: F.transform(b, lambda block: F.aggregate(block, F.lit(0), lambda total, v: total + v))
        starts = lambda b: F.aggregate(
            totals(b), F.array(F.lit(0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v)
        )
        return bound(blocks, lambda b: F.flatten(F.zip_with(F.slice(starts(b), F.lit(1), F.size(b)), b, extend)))

    return bound(values, summed)


def located(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Matches of a pattern as structs (start, rank, kind, end, value), in text order.

    The text between matches comes from a split by the same pattern, so the lengths of gaps and
    matches add up to positions. ``keep`` takes the text and gives an array of booleans.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    flags = keep(text) if keep else F.transform(matches, lambda m: F.lit(True))
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), matches.alias("matches"), flags.alias("keep"))

    def spans(found: Column) -> Column:
        sizes = F.zip_with(
            F.slice(found["gaps"], F.lit(1), F.size(found["matches"])), found["matches"], lambda g, m: F.length(g) + F.length(m)
        )
        parts = F.arrays_zip(running_sums(sizes).alias("end"), found["matches"].alias("match"), found["keep"].alias("keep"))
        return F.transform(
            F.filter(parts, lambda p: p["keep"]),
            lambda p: F.struct(
                (p["end"] - F.length(p["match"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                p["end"].alias("end"), p["match"].alias("value"),
            ),
        )

    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    return F.when(text.rlike(pattern), bound(found, spans)).otherwise(nothing)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, sorted by start, then kind."""
    long_value = lambda t: F.transform(
        F.regexp_extract_all(t, F.lit(PATTERNS["assign"]), F.lit(2)), lambda v: F.length(v) >= VALUE_LENGTH
    )
    found = [
        located(text, pattern, kind, rank, long_value if kind == "assign" else None)
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def character_class(char: Column) -> Column:
    """0-25 lower-case letters, 26-51 capitals, 52 digits, 53 anything else."""
    code = F.ascii(char)
    return (
        F.when(code.between(97, 122), code - 97)
        .when(code.between(65, 90), code - 39)
        .when(code.between(48, 57), F.lit(52))
        .otherwise(F.lit(53))
    )


def transitions(text: Column) -> Column:
    """Numbers of the text's adjacent pairs of character classes."""
    classes = F.transform(F.split(text, ""), character_class)
    return F.transform(
        F.array(classes),
        lambda c: F.zip_with(
            F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c)), lambda a, b: a * CLASSES + b
        ),
    )[0]


def log_ratios(samples: DataFrame) -> list[float]:
    """Fit both models on labelled strings (``value``, ``random``) and return, for every pair of
    classes, log P(next | last, random) - log P(next | last, ordinary).

    Counts are smoothed towards even chances for each character, so an unlabelled side is a model
    of even chances. The result has one number per pair of classes, whatever the samples' size.
    """
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(transitions(F.col("value"))).alias("pair"))
    counts = {(r.random, r.pair): r.n for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    share = [1.0] * 52 + [10.0, 4.0]
    logs = {}
    for random in (True, False):
        for last in range(CLASSES):
            row = [counts.get((random, last * CLASSES + c), 0) + share[c] / 2 for c in range(CLASSES)]
            total = sum(row)
            logs.update({(random, last * CLASSES + c): log(n / total) for c, n in enumerate(row)})
    return [logs[True, p] - logs[False, p] for p in range(CLASSES * CLASSES)]


def made_identifiers(words: Column) -> Column:
    """Names as programs have them, made of each three words in a row: with capitals inside, with
    underscores or hyphens, numbered, and as paths."""

    def names(i: Column) -> Column:
        a, b, c = (F.lower(F.element_at(words, i + k)) for k in range(3))
        return F.array(
            F.concat(a, F.initcap(b), F.initcap(c)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c)),
            F.concat_ws("_", a, b, c), F.upper(F.concat_ws("_", a, b)), F.concat_ws("-", a, b, F.length(c).cast("string")),
            F.concat(F.lit("/"), F.concat_ws("/", a, b, c)),
        )

    starts = F.sequence(F.lit(1), F.size(words) - 2, F.lit(3))
    return F.when(F.size(words) > 2, F.flatten(F.transform(starts, names))).otherwise(F.array().cast("array<string>"))


def labelled_samples(documents: DataFrame, wanted: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings labelled by the patterns: values they find in any document count as random. Ordinary
    are, in about ``wanted`` documents chosen by hash, runs that the patterns leave, if they hold no
    more than one digit group, and identifiers made of the documents' words."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    random = texts.select(F.explode(pattern_spans(F.col("text"))).alias("s")).select(
        F.regexp_extract("s.value", r"([A-Za-z0-9+/_.=-]+)$", 1).alias("value"), F.lit(True).alias("random")
    )
    chosen = texts.where(hashed_share(wanted, texts.count(), "doc_id", "text"))
    left = "text"
    for pattern in PATTERNS.values():
        left = F.regexp_replace(left, pattern, " ")
    runs = F.filter(
        F.regexp_extract_all(left, F.lit(ORDINARY), F.lit(0)), lambda r: ~r.rlike("[0-9][^0-9]+[0-9]")
    )
    words = F.regexp_extract_all(left, F.lit(NAME_WORD), F.lit(0))
    ordinary = chosen.select(F.explode(F.concat(runs, bound(words, made_identifiers))).alias("value"))
    return random.unionByName(ordinary.select("value", F.lit(False).alias("random")))


def random_spans(text: Column, known: Column, ratios: list[float], rank: int) -> Column:
    """Runs of key characters with a letter that score as random and do not meet a ``known`` span."""
    table = F.lit(np.array(ratios))
    score = lambda value: F.aggregate(
        transitions(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1)
    )
    runs = located(text, CANDIDATE, "random", rank)
    meets = lambda known, r: F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
    apart = bound(known, lambda known: F.filter(runs, lambda r: ~meets(known, r)))
    return F.filter(apart, lambda r: r["value"].rlike("[A-Za-z]") & (score(r["value"]) >= RANDOM_FROM))


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Per row: ``doc_id``, ``base`` (pattern spans) and ``added`` (random-looking spans), arrays of
    (start, rank, kind, end, value). Null texts count as empty; repeated rows are kept."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    based = texts.select("doc_id", "text", pattern_spans(F.col("text")).alias("base"))
    return based.select(
        "doc_id", "base", random_spans(F.col("text"), F.col("base"), ratios, len(PATTERNS)).alias("added")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
