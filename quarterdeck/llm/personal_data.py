"""Find personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the regular forms. A character tagger, trained on spans that the patterns label in
a sample of the corpus and on loosened copies of them, adds the forms that patterns miss, such as
a phone number without its plus sign. Added spans never touch those of the patterns and are
named after the kind they resemble, ``like_phone`` and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import hashed_share, text_or_empty
from quarterdeck.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
TRAIN_WINDOW = 96
#: Snippets with labelled spans, and as many without, that the tagger is trained on.
SNIPPETS = 1500
GROUP_CHARACTERS = 400_000

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Runs of digits are taken whole, so that a failed start is not tried again inside the run.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LIKELY_EMAIL = re.compile(r"(?:@|\bat\b).*\w\.\w")
#: Digits that an added span must hold, by kind.
LIKELY_DIGITS = {"email": (0, 64), "ip": (4, 12), "card": (13, 19), "phone": (8, 15)}


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @: the longest local part that no earlier address has taken."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def valid_ip(match: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.split("."))


def valid_card(match: str) -> bool:
    digits = [ord(c) - 48 for c in match if c not in " -"]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start."""
    spans = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if valid_ip(m[0])]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if valid_card(m[0])]
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def loosened(kind: str, value: str) -> str:
    """A form of a span that its pattern does not find."""
    if kind == "email":
        return value.replace("@", " at ")
    if kind == "ip":
        return value.replace(".", " . ")
    if kind == "card":
        digits = re.sub("[ -]", "", value)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value.lstrip("+")


def snippets(documents: DataFrame, bound: int = SNIPPETS) -> list[tuple[str, str, int, int]]:
    """About ``bound`` distinct snippets of text around labelled spans and as many without any, chosen
    by hash: (text, kind or "", start, end)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for kind, a, b in spans[:4] or [("", len(text) // 2, len(text) // 2)]:
                    if b - a < TRAIN_WINDOW // 2:
                        begin = max(0, a - 24)
                        rows.append((text[begin : begin + TRAIN_WINDOW], kind, a - begin, b - begin))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "kind", "a", "b"])

    found = documents.select(text_or_empty().alias("text")).mapInArrow(cut, "text string, kind string, a int, b int")
    labelled = F.col("kind") != ""
    sizes = dict(found.groupBy(labelled).agg(F.approx_count_distinct(F.xxhash64("text", "kind"))).collect())
    share = F.lit(False)
    for side, rows in sizes.items():
        share = share | ((labelled == side) & hashed_share(bound, rows, "text", "kind"))
    rows = found.where(share).distinct().orderBy(~labelled, F.xxhash64("text", "kind"), "text", "a", "b")
    return [(r.text, r.kind, r.a, r.b) for r in rows.select("text", "kind", "a", "b").collect()]


def train_tagger(samples: list[tuple[str, str, int, int]]) -> Tagger | None:
    """Train on snippets as they are and with their span loosened; None without labelled spans."""
    if not any(kind for _, kind, _, _ in samples):
        return None
    x, y = [], []
    for i, (text, kind, a, b) in enumerate(samples):
        forms = [text[a:b], loosened(kind, text[a:b])] if kind else [""]
        for form in forms:
            codes = np.zeros(TRAIN_WINDOW, np.uint8)
            tags = np.zeros(TRAIN_WINDOW, np.uint8)
            coded = symbols(text[:a] + form + text[b:])[:TRAIN_WINDOW]
            codes[: len(coded)] = coded
            tags[a : a + len(form)] = KINDS.index(kind) + 1 if kind else 0
            x.append(codes)
            y.append(tags)
    return Tagger(len(KINDS) + 1).train(np.array(x), np.array(y))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Runs of one tag in each text, without outer spaces, if they look likely for it."""
    tags = tagger.tag(texts)
    edges = np.cumsum([0] + [len(t) for t in texts])
    change = np.flatnonzero(np.concatenate([[True], tags[1:] != tags[:-1]])) if len(tags) else np.empty(0, int)
    change = np.union1d(change, edges[:-1][np.diff(edges) > 0])
    ends = np.append(change[1:], len(tags))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    runs = np.flatnonzero(tags[change] > 0) if len(tags) else []
    for a, b in zip(change[runs].tolist(), ends[runs].tolist()):
        i = int(np.searchsorted(edges, a, "right")) - 1
        value, kind = texts[i][a - edges[i] : b - edges[i]], KINDS[tags[a] - 1]
        start = a - int(edges[i]) + len(value) - len(value.lstrip())
        value = value.strip()
        low, high = LIKELY_DIGITS[kind]
        likely = low <= len(DIGIT.findall(value)) <= high and (kind != "email" or LIKELY_EMAIL.search(value))
        if len(value) >= 7 and likely:
            out[i].append((kind, start, start + len(value)))
    return out


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per row: ``doc_id``, ``n_email`` to ``n_phone`` (pattern matches), ``base`` and ``added``:
    spans as ``kind:start:end``, comma-joined, by kind, then start. Positions are code points, ends
    exclusive. Null texts count as empty."""

    def written(spans: list[tuple[str, int, int]]) -> str:
        return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, added = batch.column(1).to_pylist(), []
            base = [pattern_spans(t) for t in texts]
            begin = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= GROUP_CHARACTERS or i == len(texts) - 1:
                    group = texts[begin : i + 1]
                    added += tagged_spans(group, tagger) if tagger else [[] for _ in group]
                    begin, size = i + 1, 0
            fresh = [
                sorted(
                    ((f"like_{k}", a, b) for k, a, b in more if all(b <= c or d <= a for _, c, d in known)),
                    key=lambda s: (KINDS.index(s[0][5:]), s[1]),
                )
                for more, known in zip(added, base)
            ]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(map(written, base), pa.string()), pa.array(map(written, fresh), pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base", "added"],
            )

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(find, f"doc_id long, {counts}, base string, added string")
