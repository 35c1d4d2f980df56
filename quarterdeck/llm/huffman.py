"""Canonical length-limited Huffman codes for token ids, packed and unpacked in numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
#: Ids between two checkpoints, which are decoded side by side.
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` bits, by package-merge; 0 for unused ids.

    Each round merges the ids' counts with pairs of the round before. Going back from the last
    round, the cheapest items taken are some number of ids, each of which gets one more bit,
    and some pairs, which open twice as many items a round earlier.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError("too many ids for the length limit")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    rounds, pairs = [], np.empty(0)
    for _ in range(max_bits):
        items = np.concatenate([leaves, pairs])
        rank = np.argsort(items, kind="stable")
        rounds.append(rank < len(leaves))
        items = items[rank]
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_leaf in reversed(rounds):
        ids = int(is_leaf[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


class Code:
    """Canonical codes for given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (MAX_BITS - self.lengths[order])
        first = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (MAX_BITS - self.lengths[order])
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol[: spans.sum()] = np.repeat(order, spans)
        self.step = np.ones(1 << MAX_BITS, np.int64)
        self.step[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Code ids; returns the bits and the checkpoints, the bits used by each full stride."""
        if not len(ids):
            return b"", b""
        size = self.lengths[ids]
        end = np.cumsum(size)
        start = end - size
        code, word = self.codes[ids], start >> 6
        shift = 64 - (start & 63) - size
        crosses = shift < 0
        high = np.where(
            crosses, code >> np.maximum(-shift, 0).astype(np.uint64), code << np.maximum(shift, 0).astype(np.uint64)
        )
        words = np.zeros(int(end[-1] >> 6) + 2, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
        words[word[crosses] + 1] |= code[crosses] << (64 + shift[crosses]).astype(np.uint64)
        marks = np.append(start[::STRIDE], end[-1])
        bits = words.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8]
        return bits, np.diff(marks).astype("<u2").tobytes()

    def unpack(self, bits: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """Ids of a packed block: every stride is decoded from its checkpoint, all in step."""
        if not n:
            return np.empty(0, np.uint32)
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        used = np.frombuffer(checkpoints, "<u2").astype(np.int64)
        at = np.cumsum(used) - used
        last = len(bits) * 8
        out = np.empty((STRIDE, len(at)), np.uint32)
        for i in range(STRIDE):
            byte = at >> 3
            code = window[byte] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & np.uint32((1 << MAX_BITS) - 1)
            out[i] = self.symbol[code]
            at = np.minimum(at + self.step[code], last)
        return out.T.reshape(-1)[:n]
