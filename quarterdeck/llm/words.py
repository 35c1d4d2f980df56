"""Number the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarterdeck.llm.near_dedup import STEP, mixed

SPACE = 32


def numbered_words(text: bytes) -> tuple[np.ndarray, pa.BinaryArray]:
    """The words between spaces as numbers, in order, and the distinct words, by first sight.

    Every distinct word keeps one space behind it, as it has in the text.
    """
    raw = np.frombuffer(text + b" ", np.uint8)
    keep = raw != SPACE
    keep[1:] |= keep[:-1].copy()  # the first space behind a word stays
    packed = raw[keep]
    ends = np.flatnonzero(packed == SPACE) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def word_hashes(words: pa.BinaryArray, behind: int = 0) -> np.ndarray:
    """64-bit hashes, equal in all processes; the last ``behind`` bytes of every word are left out."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(max(1, sizes.max()), STEP))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers[place]
    terms[place >= np.repeat(sizes - behind, sizes)] = 0
    return mixed(np.add.reduceat(np.append(terms, np.uint64(0)), starts) * (sizes > 0))
