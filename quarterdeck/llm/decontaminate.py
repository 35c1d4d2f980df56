"""Find benchmark passages in documents by q-gram filtering and banded alignment.

A stretch of ``WINDOW`` characters of a benchmark text counts as leaked where a document holds it
with at most ``EDITS`` character edits. Such a match keeps at least
``WINDOW - Q + 1 - Q * EDITS`` of the stretch's q-grams (the q-gram lemma), all close to one
diagonal. So shared q-grams are counted in overlapping diagonal bands, only regions that reach
this bound are kept, and those are verified by banded alignment. The filter loses no match.

Letters are compared without case; other ASCII characters count as spaces, and runs of spaces as
one. A benchmark text shorter than the window is sought whole, with edits in proportion; one
shorter than a q-gram is not sought. Null and empty texts hold and leak nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import text_or_empty

WINDOW, EDITS, Q = 60, 3, 10
#: Characters of benchmark text sought in one pass over the documents.
PASS_CHARACTERS = 1_000_000
GROUP_CHARACTERS = 100_000
TABLE_BITS = 21
#: Windows aligned side by side.
ALIGNED_ROWS = 10_000
BASE = 0x9E3779B97F4A7C15
LEAK_SCHEMA = "doc_id long, item_id long, start long, end long"


def _folding() -> np.ndarray:
    """Folded code of each character below 0x250; 32 for everything that counts as a space."""
    table = np.arange(0x250, dtype=np.uint32)
    for code in range(0x250):
        char = chr(code)
        lower = char.lower()
        if len(lower) == 1:
            table[code] = ord(lower)
        if not char.isalnum():
            table[code] = 32
    table[0] = 0  # separates texts
    return table


FOLD = _folding()


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded codes of a text and their positions in it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < len(FOLD), FOLD[np.minimum(codes, len(FOLD) - 1)], codes)
    space = codes == 32
    space[1:] &= space[:-1]
    space[:1] = False
    at = np.flatnonzero(~space)
    return codes[at], at


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``Q`` codes, from hashes of runs of 1, 2, 4 and 8."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    power = lambda n: np.uint64(pow(BASE, n, 1 << 64))
    runs = {1: codes.astype(np.uint64)}
    for n in (2, 4, 8):
        half = runs[n // 2]
        runs[n] = half[: -n // 2] * power(n // 2) + half[n // 2 :]
    done, out = 8, runs[8]
    for n in (2,):
        out = out[: len(codes) - done - n + 1] * power(n) + runs[n][done:]
        done += n
    return (out ^ (out >> np.uint64(29))) * power(3)


class PassageIndex:
    """The q-grams of benchmark texts, which lie one after the other on one line."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        parts = [folded(text.strip())[0] for _, text in items]
        self.ids = np.array([i for i, _ in items], np.int64)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.line = np.concatenate([np.append(p, 0) for p in parts]).astype(np.uint32)
        self.begins = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.windows = np.minimum(self.sizes, WINDOW)
        self.edits = self.windows * EDITS // WINDOW
        self.needs = np.maximum(1, self.windows - Q + 1 - Q * self.edits)
        hashes = gram_hashes(self.line)
        owner = np.searchsorted(self.begins, np.arange(len(hashes)), "right") - 1
        places = np.flatnonzero(np.arange(len(hashes)) + Q <= (self.begins + self.sizes)[owner])
        places = places[np.argsort(hashes[places], kind="stable")]
        self.places, self.owner = places, owner
        self.grams, self.first, self.many = np.unique(hashes[places], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of equal q-grams: in ``codes`` and on the benchmark line."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - TABLE_BITS)])
        if not len(at) or not len(self.grams):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        equal = self.grams[gram] == hashes[at]
        at, gram = at[equal], gram[equal]
        many = self.many[gram]
        inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(at, many), self.places[np.repeat(self.first[gram], many) + inside]

    def regions(self, codes: np.ndarray) -> np.ndarray:
        """Runs of q-grams that reach their item's bound within one band and window. Rows are item,
        band's lowest diagonal, first and last q-gram on the line, first q-gram in ``codes``."""
        at, place = self.shared(codes)
        item = self.owner[place]
        width = np.maximum(self.edits[item], 1)
        band = (at - place) // width
        at, place, item = np.tile(at, 2), np.tile(place, 2), np.tile(item, 2)
        width, band = np.tile(width, 2), np.concatenate([band, band - 1])
        rank = np.lexsort((at, band, item))
        at, place, item, width, band = at[rank], place[rank], item[rank], width[rank], band[rank]
        last = np.arange(len(at)) + self.needs[item] - 1
        inside = np.flatnonzero(last < len(at))
        last = last[inside]
        near = (item[last] == item[inside]) & (band[last] == band[inside])
        near &= at[last] - at[inside] <= self.windows[item[inside]] - Q + self.edits[item[inside]]
        i, j = inside[near], last[near]
        return np.stack([item[i], band[i] * width[i], place[i], place[j], at[i]])

    def starts(self, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place on the line where a window can start that holds a region's q-grams."""
        item, _, one, other, _ = regions
        size = self.windows[item]
        low = np.maximum(self.begins[item], np.maximum(one, other) + Q - size)
        return low, np.minimum(np.minimum(one, other), self.begins[item] + self.sizes[item] - size)

    def aligned(self, codes: np.ndarray, item: int, diagonals: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Align windows as long as the item's, each near its diagonal, all side by side. Rows of the
        result are the number of a window within its edit budget and the matched range of ``codes``."""
        size, edits = int(self.windows[item]), int(self.edits[item])
        half = 2 * max(edits, 1)
        steps = np.arange(-half, half + 1)
        # A cell holds edits * unit + the step at which its alignment began.
        unit = len(steps)
        cost = np.tile(np.arange(unit), (len(starts), 1))
        centre = (starts + diagonals + max(edits, 1))[:, None] + steps
        for i in range(size):
            spot = centre + i
            there = codes[np.clip(spot, 0, len(codes) - 1)]
            outside = (spot < 0) | (spot >= len(codes))
            match = cost + unit * ((there != self.line[starts + i][:, None]) | outside)
            match[:, :-1] = np.minimum(match[:, :-1], cost[:, 1:] + unit)
            cost = np.minimum.accumulate(match - unit * steps, axis=1) + unit * steps
        best = cost.min(axis=1)
        fits = np.flatnonzero(best // unit <= edits)
        low = centre[fits, best[fits] % unit]
        high = centre[fits, cost[fits].argmin(axis=1)] + size
        return np.stack([fits, np.maximum(low, 0), np.minimum(high, len(codes))])

    def located(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' first positions when joined, their folded codes with positions, and the regions
        to verify with the index of the text that holds each."""
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        codes, at = folded("\0".join(texts))
        regions = self.regions(codes)
        return begins, codes, at, regions, np.searchsorted(begins, at[regions[4]], "right") - 1

    def leaking(self, texts: list[str]) -> set[int]:
        """Indexes of the texts that hold a leak. A text is left at its first match."""
        _, codes, _, regions, owners = self.located(texts)
        found = set()
        for text, item, diagonal, low, high in zip(owners.tolist(), *regions[:2].tolist(), *self.starts(regions)):
            if text not in found and low <= high:
                starts = np.arange(low, high + 1)
                if self.aligned(codes, item, np.full(len(starts), diagonal), starts).size:
                    found.add(text)
        return found

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(index of the text, item, start, end) of every leaked span: matches of one item that overlap
        are one span."""
        begins, codes, at, regions, text = self.located(texts)
        low, high = self.starts(regions)
        item, diagonal = regions[:2]
        rank = np.lexsort((low, diagonal, item, text))
        rank = rank[(low <= high)[rank]]
        if not len(rank):
            return
        text, item, diagonal, low, high = (x[rank] for x in (text, item, diagonal, low, high))
        # Regions of one diagonal share most windows; each window is aligned once.
        low = np.maximum(low, reached_before(high + 1, text, item, diagonal))
        many = np.maximum(high - low + 1, 0)
        region = np.repeat(np.arange(len(many)), many)
        starts = np.arange(len(region)) - np.repeat(np.cumsum(many) - many, many) + low[region]
        matches = []
        for size in np.unique(self.windows[item]):
            rows = np.flatnonzero(self.windows[item[region]] == size)
            for some in np.split(rows, range(ALIGNED_ROWS, len(rows), ALIGNED_ROWS)):
                if len(some):
                    fits, start, end = self.aligned(codes, item[region[some[0]]], diagonal[region[some]], starts[some])
                    owner = region[some[fits]]
                    matches.append(np.stack([text[owner], item[owner], at[start], at[end - 1] + 1]))
        text, item, start, end = np.concatenate(matches, axis=1)
        start, end = np.maximum(start, begins[text]), np.minimum(end, begins[text + 1] - 1)
        rank = np.lexsort((start, item, text))
        text, item, start, end = (x[rank] for x in (text, item, start, end))
        first = np.flatnonzero(start >= reached_before(end, text, item))
        if len(first):
            spans = text[first], item[first], start[first] - begins[text[first]], np.maximum.reduceat(end, first) - begins[text[first]]
            yield from zip(*(x.tolist() for x in spans))


def reached_before(ends: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """The greatest of the preceding ``ends`` with equal keys, or 0. Rows are sorted by the keys."""
    if not len(ends):
        return ends
    new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    shift = np.concatenate([[0], np.cumsum(new)]) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + shift) - shift
    return np.concatenate([[0], np.where(new, 0, reached[:-1])])


@lru_cache(maxsize=2)
def passage_index(items: tuple[tuple[int, str], ...]) -> PassageIndex:
    return PassageIndex(items)


def batches_of_texts(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``GROUP_CHARACTERS`` in all, with the first one's index."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARACTERS:
            yield begin, texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def benchmark_passes(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark in blocks of bounded size. Each block is sought in one pass of its own, so a
    benchmark of any size takes no more memory than a block."""
    block, size = [], 0
    rows = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.translate("text", "\0", " "))
    for item_id, text in rows.toLocalIterator():
        block.append((item_id if item_id is not None else -1, text))
        size += len(text)
        if size >= PASS_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per leaked span of a document: ``doc_id``, ``item_id`` and the code points ``start`` to
    ``end`` (exclusive). An item held twice gives two. Repeated rows are searched one by one."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.translate(text_or_empty(), "\0", " ").alias("text")
    )
    found = documents.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for items in benchmark_passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = passage_index(items)
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for begin, group in batches_of_texts(batch.column(1).to_pylist()):
                    rows += [(ids[begin + t], int(index.ids[i]), a, b) for t, i, a, b in index.leaks(group)]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end"]
                )

        found = found.unionByName(texts.mapInArrow(search, LEAK_SCHEMA))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` (with a ``text`` column) that hold no benchmark passage."""
    clean = documents
    for items in benchmark_passes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = passage_index(items)
            for batch in batches:
                texts = [(t or "").replace("\0", " ") for t in batch.column("text").to_pylist()]
                kept = np.ones(len(texts), bool)
                for begin, group in batches_of_texts(texts):
                    kept[[begin + t for t in index.leaking(group)]] = False
                yield batch.filter(pa.array(kept))

        clean = clean.mapInArrow(keep, documents.schema)
    return clean
