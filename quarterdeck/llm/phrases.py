"""Mine collocations: phrases of two to four words that stick together, language by language.

Phrases are counted in Toivonen's way. A sample of the documents proposes the phrases that are
likely frequent. One pass over all documents then counts, exactly, these phrases and their
negative border: all others whose parts, shorter by one word, were proposed. Where a phrase of the
border turns out to be frequent, the sample missed it, and longer phrases around it are still
uncounted. Further passes count only those, until no pass finds another miss. So the result
never depends on the sample, only the number of passes does.

The proposed phrases are kept as a bitmap of hashes of fixed size. A false hit there only makes a
pass count a phrase in vain.

Text is lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line breaks, pieces into words
at spaces and tabs. Phrases never cross pieces. Null texts count as empty, a null language is
``und``, repeated rows count apiece, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored, text_or_empty
from quarterdeck.llm.near_dedup import STEP, mixed
from quarterdeck.llm.words import numbered_words, word_hashes

LONGEST = 4
#: Piece ends become a word of their own, tabs become spaces.
PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")
#: Text that a task counts at a time. Word numbers then fit 21 bits.
BATCH_BYTES = 1 << 23
WORD_BITS = 21
BITMAP_BITS = 1 << 26
#: Counts leave Python in batches of so many rows. ``key`` is the phrase's size, its words and its
#: language as one text, since one column takes far less room in a shuffle than three.
COUNT_ROWS = 1 << 17
COUNT_SCHEMA = "key string, n long"


@dataclass(frozen=True)
class Mining:
    """Occurrences from which a phrase counts as frequent, one document in ``sample`` is sampled, and
    the share of the expected occurrences that suffices there."""

    least: int = 30
    sample: int = 8
    slack: float = 0.75

    @property
    def least_in_sample(self) -> int:
        return max(1, round(self.least / self.sample * self.slack))


def pieces(texts: list[bytes]) -> bytes:
    """One text, in which a full stop stands for every end of a piece or text."""
    return b". " + b".".join(texts).lower().translate(PIECES).replace(b".", b" . ") + b" ."


def longer_hash(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases, each with one word more."""
    return mixed(hashes * STEP + word)


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash."""
    mask = np.uint64(BITMAP_BITS - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    eight, low = np.uint64(3), np.uint64(7)
    first, second = (bitmap[p >> eight] >> (p & low).astype(np.uint8) & 1 for p in places(hashes))
    return (first & second).astype(bool)


def extendable(line: np.ndarray, hashes: np.ndarray, bitmap: np.ndarray, longest: int) -> list[np.ndarray]:
    """For sizes 2 to ``longest``: where in ``line`` a phrase starts whose parts are both proposed."""
    known = holds(bitmap, mixed(hashes))
    known[0] = False
    part, phrase = known[line], mixed(hashes)[line]
    out = []
    for size in range(2, longest + 1):
        starts = np.flatnonzero(part[:-1] & part[1:])
        out.append(starts)
        if size < longest:
            grown = longer_hash(phrase[starts], hashes[line[starts + size - 1]])
            phrase, part = np.zeros_like(phrase), np.zeros_like(part)
            phrase[starts], part[starts] = grown, holds(bitmap, grown)
    return out


def counted(line: np.ndarray, starts: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases at ``starts``, as one array of word numbers per place, and their counts."""
    code, keys = line[starts], []
    for i in range(1, size):
        if i == 3:  # three words fill 63 bits: number them before the fourth joins
            distinct, code = np.unique(code, return_inverse=True)
            keys.append(distinct)
        code = (code << WORD_BITS) | line[starts + i]
    code, counts = np.unique(code, return_counts=True)
    mask, words = (1 << WORD_BITS) - 1, []
    if keys:
        words, code = [code & mask], keys[0][code >> WORD_BITS]
    for _ in range(min(size, 3)):
        words.insert(0, code & mask)
        code = code >> WORD_BITS
    return words, counts


def batch_counts(
    lang: str, texts: list[bytes], sizes: range, bitmap: np.ndarray | None, before: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Rows of ``COUNT_SCHEMA`` for texts of one language."""
    line, words = numbered_words(pieces(texts))  # number 0 ends a piece

    def rows(parts: list[np.ndarray], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        size, end = str(len(parts)).encode(), b"\n" + lang.encode()
        for at in range(0, len(counts), COUNT_ROWS):
            here = slice(at, at + COUNT_ROWS)
            key = pc.binary_join_element_wise(size, *[words.take(pa.array(p[here])) for p in parts], end, b"")
            yield pa.RecordBatch.from_arrays([key.cast(pa.string()), pa.array(counts[here])], ["key", "n"])

    if 1 in sizes:
        counts = np.bincount(line)
        yield from rows([np.arange(1, len(counts))], counts[1:])
    if bitmap is not None:
        hashes = mixed(word_hashes(words, behind=1) + np.uint64(crc32(lang.encode())))
        starts = extendable(line, hashes, bitmap, sizes[-1])
        done = extendable(line, hashes, before, sizes[-1]) if before is not None else None
        for size in sizes:
            if size > 1:
                here = starts[size - 2]
                if done is not None:
                    here = np.setdiff1d(here, done[size - 2], assume_unique=True)
                if len(here):
                    yield from rows(*counted(line, here, size))


def count_phrases(
    documents: DataFrame, sizes: range, bitmap: np.ndarray | None = None, before: np.ndarray | None = None
) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``size``, ``n``) of all words, if ``sizes`` has 1, and of the
    longer phrases whose parts are in ``bitmap`` but not all in ``before``."""
    shared = documents.sparkSession.sparkContext.broadcast((bitmap, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                waiting[lang].append(text)
                size += len(text)
                if size >= BATCH_BYTES:
                    for item in waiting.items():
                        yield from batch_counts(*item, sizes, *shared.value)
                    waiting, size = defaultdict(list), 0
        for item in waiting.items():
            yield from batch_counts(*item, sizes, *shared.value)

    counts = documents.mapInArrow(count, COUNT_SCHEMA).groupBy("key").agg(F.sum("n").alias("n"))
    return counts.select(
        F.expr("substring(key, instr(key, ' \\n') + 2)").alias("lang"),
        F.expr("substring_index(substring(key, 2), ' \\n', 1)").alias("phrase"),
        F.expr("cast(left(key, 1) AS int)").alias("size"),
        "n",
    )


def phrase_bitmap(phrases: DataFrame, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Add phrases to a bitmap; also returns how many were not in it. What reaches the driver is
    bounded by the bitmap's size: a row for each of its 64-bit words."""
    old = phrases.sparkSession.sparkContext.broadcast(bitmap)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.fromiter((crc32(lang.encode()) for lang in batch.column(0).to_pylist()), np.uint64, batch.num_rows)
            split = pc.split_pattern(batch.column(1), b" ")
            first, sizes = split.offsets.to_numpy()[:-1], split.value_lengths().to_numpy()
            words = word_hashes(split.values)
            hashes = mixed(mixed(words[first] + langs))
            for i in range(1, sizes.max(initial=0)):
                more = sizes > i
                hashes[more] = longer_hash(hashes[more], mixed(words[first[more] + i] + langs[more]))
            if old.value is not None:
                hashes = hashes[~holds(old.value, hashes)]
            at = np.concatenate(places(hashes)).astype(np.int64)
            new = np.repeat([1, 0], len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(1 << (at & 63)), pa.array(new)], ["at", "bit", "new"])

    marks = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(mark, "at long, bit long, new long")
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bits"), F.sum("new").alias("new")).toArrow()
    out = np.zeros(BITMAP_BITS >> 3, np.uint8) if bitmap is None else bitmap.copy()
    out.view("<i8")[found["at"].to_numpy()] |= found["bits"].to_numpy()
    return out, int(found["new"].to_numpy().sum())


def frequent_phrases(documents: DataFrame, mining: Mining = Mining()) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that are frequent in their language, with exact counts
    (``lang``, ``phrase``, ``size``, ``n``), and all words of each language (``lang``, ``total``)."""
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    sample = texts.where(F.pmod(F.xxhash64("lang", "text"), F.lit(mining.sample)) == 0)
    bitmap = None
    for size in range(1, LONGEST):
        proposed = count_phrases(sample, range(size, size + 1), bitmap).where(F.col("n") >= mining.least_in_sample)
        bitmap, _ = phrase_bitmap(proposed, bitmap)

    counts = stored(
        count_phrases(texts, range(1, LONGEST + 1), bitmap)
        .withColumn("one", F.when(F.col("size") == 1, F.col("n")))
        .where((F.col("n") >= mining.least) | (F.col("size") == 1)),
        "phrases",
    )
    totals = counts.groupBy("lang").agg(F.sum("one").alias("total"))
    frequent = found = counts.drop("one").where(F.col("n") >= mining.least)
    while True:
        grown, missed = phrase_bitmap(found.where(F.col("size") < LONGEST), bitmap)
        if not missed:
            return frequent, totals
        found = count_phrases(texts, range(2, LONGEST + 1), grown, bitmap).where(F.col("n") >= mining.least)
        found = stored(found, "missed-phrases")
        frequent, bitmap = frequent.unionByName(found), grown


def collocations(documents: DataFrame, top: int = 2000, mining: Mining = Mining()) -> DataFrame:
    """The ``top`` phrases of every language by how far they stick together: ``lang``, ``rank``,
    ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its two parts), ``n`` (words of the
    language) and ``score``.

    A phrase is cut where its parts are commonest beside it: the cut with the lowest
    2,000,000 * a / (l + r), rounded down, counts, the first one in a tie. A phrase that occurs in
    four fifths of its places inside one longer phrase gives way to that one. Equal scores are
    ordered by count, then by the phrase's bytes.
    """
    frequent, totals = frequent_phrases(documents, mining)
    frequent = stored(frequent, "frequent-phrases")
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    parts = frequent.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (cast(l AS decimal(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("words", F.split("phrase", " ")).select(
        "lang", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), m -> "
            "transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"
        )).alias("phrase"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
