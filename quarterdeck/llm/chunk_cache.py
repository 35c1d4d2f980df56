"""Encode texts through a cache of their space-separated chunks.

Splitting a text at single spaces never cuts a token of the byte-level tokenizer, because a
single space between two visible characters always starts a new pre-token. So the ids of a text
are those of its chunks, each with the space before it, and every distinct chunk is encoded once
for as long as the cache holds it. Arrow splits the texts, finds the distinct chunks of a group of
texts and joins their ids, so that Python meets each chunk once a group. Texts with runs of white
space go to the tokenizer whole.

The tokenizer cuts text where letters, digits, symbols and white space meet, and merges bytes within
each piece. If no vocabulary entry holds bytes of two kinds, nothing merges across those places, so
plain chunks are merged without the cutting, which takes half of the tokenizer's time. Entries with an
apostrophe do mix kinds (``'s``), so chunks with one are not plain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHE_ENTRIES = 500_000
GROUP = 256
#: Texts whose chunks are looked up together, fewer if they hold more than so many bytes.
TEXTS, TEXT_BYTES = 2048, 1 << 24
#: New chunks encoded as one text: the tokenizer is slower on longer ones.
NEW_CHUNKS = 64

SYMBOLS = r"!-&(-/:-@\[-`{-~"
#: ASCII without apostrophe and "<" (special tokens), and the Latin-1 letters; single line breaks inside.
PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+(?:\n[!-&(-;=-~À-ÖØ-öø-ÿ]+)*")
#: Bytes of the Latin-1 letters as the vocabulary writes them, entries made of plain chunks' bytes, and
#: those of one kind.
LETTER_BYTES = "Ã¡-¬®-¿Ģ-Ń"
PLAIN_ENTRY = re.compile(rf"[ĠĊ!-&(-;=-~{LETTER_BYTES}]+")
ONE_KIND = re.compile(rf"Ġ?(?:[A-Za-z{LETTER_BYTES}]+|[0-9]+|[{SYMBOLS}]+)|[ĠĊ]+")

_ENCODERS: dict[str, "ChunkEncoder"] = {}


def groups(items: list, size: int = GROUP) -> Iterator[list]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


class ChunkEncoder:
    """Ids of texts, as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        starts = [token.startswith("Ġ") for token, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])]
        self.starts_chunk = np.array(starts)
        self.id_type = "<u2" if len(starts) <= 1 << 16 else "<u4"
        #: Merges plain chunks without cutting them first, where that gives the same ids.
        self.unsplit = self.tokenizer
        if not any(PLAIN_ENTRY.fullmatch(t) and not ONE_KIND.fullmatch(t) for t in self.tokenizer.get_vocab()):
            self.unsplit = Tokenizer.from_file(path)
            self.unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        #: Chunks met lately, and those of the time before, which are taken over when met again.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> "ChunkEncoder":
        """One encoder per process and file, so later tasks find its cache filled."""
        if path not in _ENCODERS:
            _ENCODERS[path] = cls(path)
        return _ENCODERS[path]

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks. Those that must not be cut off are left out."""
        plain, other = [], []
        for c in chunks:
            if PLAIN.fullmatch(c):
                plain.append(c)
            elif c and not (c[0].isspace() or c[-1].isspace() or "᠎" in c or "<|" in c):
                other.append(c)
        self.encode_chunks(self.unsplit, plain)
        self.encode_chunks(self.tokenizer, other)

    def encode_chunks(self, tokenizer: Tokenizer, chunks: list[str]) -> None:
        """Encode chunks together, and cut the ids where a token begins with a space."""
        for part in groups(chunks, NEW_CHUNKS):
            found = tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            cuts = self.starts_chunk[ids].nonzero()[0].tolist()
            if len(cuts) != len(part):
                raise ValueError("the tokenizer joins or splits text at single spaces")
            data = ids.tobytes()
            cuts.append(len(ids))
            for chunk, a, b in zip(part, cuts, cuts[1:]):
                self.known[chunk] = data[4 * a : 4 * b]

    def ids_of(self, chunks: list[str]) -> list[bytes | None]:
        """Ids of distinct chunks; None for a chunk that must not be cut off."""
        if len(self.known) > CACHE_ENTRIES:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, chunks))
        places = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in places:
            ids = self.older.get(chunks[i])
            if ids is None:
                new.append(chunks[i])
            else:
                self.known[chunks[i]] = ids
        self.learn(new)
        for i in places:
            found[i] = self.known.get(chunks[i])
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        size = max(1, min(TEXTS, TEXT_BYTES * len(texts) // (texts.nbytes + 1)))
        for start in range(0, len(texts), size):
            group = texts.slice(start, size)
            parts = pc.split_pattern(group, " ")
            first = pc.list_element(parts, 0).to_pylist()
            heads = [
                None if head[-1:].isspace() or head.endswith("᠎") else ids for head, ids in zip(first, self.whole(first))
            ]
            rest = pc.list_slice(parts, 1)
            chunks = rest.flatten().dictionary_encode()
            distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(self.ids_of(distinct), pa.binary()).take(chunks.indices)
            tails = pc.binary_join(pa.ListArray.from_arrays(rest.offsets, ids), b"")
            joined = pc.binary_join_element_wise(pa.array(heads, pa.binary()), tails, b"")
            for text, coded in zip(group, joined.to_pylist()):
                yield self.whole([text.as_py()])[0] if coded is None else coded
