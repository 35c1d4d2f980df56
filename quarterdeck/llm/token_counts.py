"""Count a text's tokens, merging only the words that are not one token by themselves.

The tokenizer lower-cases, drops white space, and splits text into words, single digits and runs
of symbols, each of which it merges apart from the others. Every vocabulary entry that ends a
word is encoded alone once; those that come back as themselves are proven to count 1. Other
pre-tokens are merged by the tokenizer, once per distinct pre-token. Chunks between spaces keep
their sums. Chunks with characters outside ASCII and the Latin-1 letters, or that may hold a
special token, are encoded whole by the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterdeck.llm.chunk_cache import CACHE_ENTRIES, groups
from quarterdeck.llm.common import text_or_empty

LETTERS = "a-zß-öø-ÿ"
PRE_TOKEN = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[^\t\n\r 0-9{LETTERS}]+")
PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
WORD_END = "</w>"

_COUNTERS: dict[str, "TokenCounter"] = {}


class TokenCounter:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        words = [t.removesuffix(WORD_END) for t in self.tokenizer.get_vocab() if t.endswith(WORD_END)]
        words = [w for w in words if w.isascii() and PRE_TOKEN.fullmatch(w)]
        #: Pre-tokens proven to be one token, and those merged so far.
        self.single = {w for w, n in zip(words, self.encoded(words)) if n == 1}
        self.merged: dict[str, int] = {}
        self.chunks: dict[str, int] = {}

    @classmethod
    def shared(cls, path: str) -> "TokenCounter":
        if path not in _COUNTERS:
            _COUNTERS[path] = cls(path)
        return _COUNTERS[path]

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, chunks: list[str]) -> None:
        plain, other = {}, []
        for chunk in chunks:
            if "<|" in chunk or not PLAIN.fullmatch(chunk):
                other.append(chunk)
            else:
                plain[chunk] = PRE_TOKEN.findall(chunk.lower())
        rest = list(set().union(*plain.values()).difference(self.single, self.merged))
        self.merged.update(zip(rest, self.encoded(rest)))
        single, merged = self.single, self.merged
        for chunk, parts in plain.items():
            self.chunks[chunk] = sum(1 if p in single else merged[p] for p in parts)
        self.chunks.update(zip(other, self.encoded(other)))

    def count(self, texts: list[str]) -> Iterator[int]:
        for group in groups(texts):
            split = [text.split(" ") for text in group]
            if len(self.chunks) + len(self.merged) > CACHE_ENTRIES:
                self.chunks.clear()
                self.merged.clear()
            self.learn(list(set().union(*split).difference(self.chunks)))
            for parts in split:
                yield sum(map(self.chunks.__getitem__, parts))


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.shared(tokenizer_path)
        for batch in batches:
            n = pa.array(counter.count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
