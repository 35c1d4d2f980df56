"""Find near copies with DartMinHash signatures and banded joins.

A text is a weighted set: its runs of five words, each weighted by how often it occurs. Every
element owns a region as wide as its weight, and darts fall on regions at random but equally for
all texts, since they are drawn from hashes of the element. A text keeps the earliest dart for
each of ``BANDS * ROWS`` coordinates. Two texts agree in a coordinate with the probability of
their weighted Jaccard similarity. Throwing stops at a time that leaves a few darts for each
coordinate whatever the text's length, and goes on only for texts that miss some.

Texts with equal signature bands are candidates. Within a band, every text is first compared with
up to ``HUBS`` members: those that share most bands with others, one for each value of a hash. In
small bands these are nearly all members. In a large family of copies they are the texts that
were edited least, to which most copies are similar, so few comparisons join most of the family.
Members that are still in different classes then meet where they share one of their rarest
elements. Similar texts always do (see ``possible_pairs``), so no link within a band is lost.
Similarities are computed exactly.

Equal texts are collapsed first. Null texts and texts without words resemble nothing but equal
ones. Texts of fewer than five words are one element.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import stored, text_or_empty
from quarterdeck.llm.links import components

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
HUBS = 8
DARTS = BANDS * ROWS * (log(BANDS * ROWS) + 2)
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
SHIFTS = np.array([30, 27, 31, 11], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = x ^ (x >> SHIFTS[0])
    x *= MIX[0]
    x ^= x >> SHIFTS[1]
    x *= MIX[1]
    x ^= x >> SHIFTS[2]
    return x


class WordHashes(dict):
    """64-bit hashes of words, equal in all processes, computed when a word is first seen."""

    def __missing__(self, word: str) -> int:
        if len(self) > 150_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


_WORD_HASHES = WordHashes()


def elements(text: str) -> np.ndarray:
    """Hashes of a text's runs of five words, each occurrence numbered and hashed apart: a run
    that occurs n times gives n distinct elements. Case counts, white space does not."""
    split = text.split()
    words = np.fromiter(map(_WORD_HASHES.__getitem__, split), np.uint64, len(split))
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    runs = words[:n].copy()
    for i in range(1, min(WORDS, len(words))):
        runs *= STEP  # a polynomial of the word hashes
        runs += words[i : i + n]
    runs = mixed(runs)
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    again = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return mixed(runs + again.astype(np.uint64) * STEP)


def signature(regions: np.ndarray) -> np.ndarray:
    """The earliest dart of every coordinate for regions of width 1, given by their hashes.

    Darts reach a region one after the other, at exponential intervals; each falls on a random
    coordinate. All of it follows from the region's hash.
    """
    coordinates = BANDS * ROWS
    until = DARTS / len(regions)
    while True:
        left, time = regions, np.zeros((len(regions), 1))
        darts, times, thrown, width = [], [], 0, int(until) + 2
        while len(left):
            # The next darts of every region that is not yet past the end, side by side.
            number = np.arange(thrown + 1, thrown + width + 1).astype(np.uint64)
            state = mixed(left[:, None] + number * STEP)
            waits = np.log((state >> SHIFTS[3]) * 2.0**-53 + 2.0**-54)
            reached_at = time - np.cumsum(waits, axis=1)
            hit = reached_at < until
            darts.append(state[hit])
            times.append(reached_at[hit])
            more = hit[:, -1]
            left, time, thrown = left[more], reached_at[more, -1:], thrown + width
        dart = np.concatenate(darts)[np.argsort(-np.concatenate(times))]
        place = (mixed(dart) % np.uint64(coordinates)).astype(np.int64)
        first, reached = np.zeros(coordinates, np.uint64), np.zeros(coordinates, bool)
        first[place], reached[place] = dart, True  # the last one written is the earliest dart
        if reached.all():
            return first
        until *= 2


def bands(text: str) -> list[int]:
    """One hash per band of the text's signature; none for a text without words."""
    regions = elements(text)
    if not len(regions):
        return []
    rows = signature(regions).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        out = mixed(out + rows[:, i])
    return out.view(np.int64).tolist()


def _with_python(texts: DataFrame, function, name: str) -> DataFrame:
    """Add an array of longs computed from each text, and drop the text."""
    keep = [c for c in texts.columns if c != "text"]
    schema = texts.select(*keep).withColumn(name, F.array().cast("array<bigint>")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(map(function, batch.column("text").to_pylist()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [values], keep + [name])

    return texts.mapInArrow(apply, schema)


def fingerprint(text: Column) -> Column:
    return F.unhex(F.md5(text))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``u``, ``v``) whose element sets have the required similarity."""
    left = sets.select(F.col("node").alias("u"), F.col("elements").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("elements").alias("b"))
    both = pairs.join(left, "u").join(right, "v").withColumn("same", F.size(F.array_intersect("a", "b")))
    return both.where(F.col("same") >= SIMILARITY * (F.size("a") + F.size("b") - F.col("same"))).select("u", "v")


def undecided(banded: DataFrame, hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """The nodes, with their ``root``, that share a band with a node of another class while neither
    is a hub there, so that the two were not compared."""
    rest = banded.join(hubs, ["band", "node"], "left_anti").join(roots, "node", "left")
    rest = rest.select("band", "node", F.coalesce("root", "node").alias("root"))
    mixed = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rest.join(mixed, "band").select("node", "root").distinct()


def possible_pairs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``u``, ``v``) of ``nodes`` with different ``root``, among them all similar ones.

    Every set is put in one order, rarest elements first. If the first element that two sets share
    has ``place`` elements before it in a set of ``n``, they share at most ``n - place``. So similar
    sets share an element near the start of both, and only those elements are joined. Elements of
    a single set come first and are counted, not listed.
    """
    listed = sets.join(nodes, "node").select(
        "node", "root", F.size("elements").alias("n"), F.explode("elements").alias("element")
    )
    shared = listed.groupBy("element").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = listed.join(shared, "element").groupBy("node", "root", "n")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("texts", "element"))).alias("ranked"))
    alone = F.col("n") - F.size("ranked")
    near_start = F.greatest(F.lit(0), F.col("n") - F.ceil(SIMILARITY * F.col("n")) + 1 - alone).cast("int")
    starts = ranked.select("node", "root", "n", alone.alias("alone"), F.posexplode(F.slice("ranked", 1, near_start)))
    starts = starts.select("node", "root", "n", (F.col("alone") + F.col("pos")).alias("place"), "col.element")
    starts = stored(starts, "rare-elements")

    # The smaller set of a pair has the shared element even nearer to its start.
    small = starts.where(F.col("n") - F.col("place") >= SIMILARITY * (F.col("n") + F.col("place"))).alias("a")
    most = F.least(F.expr("a.n - a.place"), F.expr("b.n - b.place"))
    pairs = small.join(
        starts.alias("b"),
        F.expr("a.element = b.element AND a.root <> b.root AND (a.n < b.n OR a.n = b.n AND a.node < b.node)")
        & (most >= SIMILARITY * (F.expr("a.n + b.n") - most)),
    )
    return pairs.select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def one_row_each(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose id and text match a row of ``wanted`` (``id``, ``fingerprint``),
    one for each match, with the other columns of ``wanted``. Texts are shuffled once."""
    keys = ["_null", "_id", "_text"]

    def keyed(rows: DataFrame, doc_id: str, text: Column) -> DataFrame:
        number = F.col(doc_id).cast("long")
        return rows.withColumns({"_null": number.isNull(), "_id": F.coalesce(number, F.lit(0)), "_text": text})

    found = keyed(documents, "doc_id", fingerprint(text_or_empty())).join(
        keyed(wanted, "id", F.col("fingerprint")).drop("id", "fingerprint"), keys
    )
    return found.dropDuplicates(keys).drop(*keys)


def row_classes(documents: DataFrame) -> DataFrame:
    """The class of every input row: ``doc_id``, ``fingerprint`` (of the text) and ``root``."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    marked = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    signed = stored(_with_python(marked, bands, "bands"), "signatures")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band-sizes")
    banded = stored(members.join(sizes, "band"), "bands")
    central = banded.groupBy("node").agg(F.sum("n").alias("shared"))
    sliced = banded.join(central, "node").groupBy("band", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("slice"))
    hubs = stored(sliced.agg(F.max(F.struct("shared", "node")).alias("top")).select("band", "top.node"), "hubs")
    pairs = banded.join(hubs.withColumnRenamed("node", "hub"), "band").where("node <> hub")
    pairs = pairs.select(F.least("node", "hub").alias("u"), F.greatest("node", "hub").alias("v"))
    wanted = nodes.join(banded.select("node").distinct(), "node").select("node", "id", "fingerprint")
    chosen = one_row_each(texts, wanted).select("node", "text")
    sets = stored(_with_python(chosen, lambda t: elements(t).view(np.int64), "elements"), "elements")
    roots = components(similar_pairs(pairs.distinct(), sets))
    apart = stored(undecided(banded, hubs, roots), "undecided")
    more = stored(similar_pairs(possible_pairs(apart, sets), sets), "similar")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(more))

    classes = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))
    return stored(signed.select("doc_id", "fingerprint").join(stored(classes, "classes"), "fingerprint"), "row-classes")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (smallest ``doc_id`` of its near copies,
    itself included) and ``class_size`` (rows).

    Classes are closed under similarity: two texts share one if a chain of similar texts links
    them. Repeated rows count apiece.
    """
    rows = row_classes(documents)
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(stored(classes, "class-sizes"), "root").select("doc_id", "class_id", "class_size")


def deduplicated(documents: DataFrame) -> DataFrame:
    """One row of every class of near copies, that with the smallest ``doc_id``, with all columns.
    A null ``doc_id`` only stays where the whole class has none."""
    rows = row_classes(documents)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("first")
    keep = stored(rows.groupBy("root").agg(first).select("first.doc_id", "first.fingerprint"), "kept-rows")
    return one_row_each(documents, keep.withColumnRenamed("doc_id", "id")).select(*documents.columns)
