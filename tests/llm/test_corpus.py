"""Corpus operators on small documents made up for these tests, odd rows included, against plain
Python versions, exact round trips and held-out rows."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterdeck.llm import (
    decontaminate, exact_dedup, huffman, mixing, near_dedup, personal_data, quality, secrets, sharding, tagger,
    token_counts, token_files,
)
from quarterdeck.llm.chunk_cache import ChunkEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghilmnorstu", k=RNG.randint(2, 9))) for _ in range(900)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# All texts, credentials and addresses below are invented.
LONG = prose(9000, 1)
TEXTS = [
    None, "", " ", "one", "two  words ", LONG, LONG, LONG + " end", "tab\tand\nline", "日本語 テキスト ½", *[prose(80, i) for i in range(40)],
    prose(80, 3), prose(80, 3), "mail me: a.b+c@mail.example.com or 10.0.0.1, +1 (555) 010-2345.", 'token = "abcdef0123456789" password:x',
]
DOCUMENTS = [(i if i != 4 else None, t, "en", f"s{i % 3}" if i % 7 else None, 0, "x", "y") for i, t in enumerate(TEXTS)]
DOCUMENTS += [DOCUMENTS[9], DOCUMENTS[9], (9, "another text", "en", "s1", 0, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    groups = {}
    for d in DOCUMENTS:
        groups.setdefault(d[1] or "", []).append(-1 if d[0] is None else d[0])
    want = Counter((d[0], max(groups[d[1] or ""]), len(groups[d[1] or ""])) for d in DOCUMENTS)
    rows = exact_dedup.exact_duplicates(docs, block_bytes=64).collect()
    assert Counter((r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert {r.text_sha256 for r in rows} == {hashlib.sha256(t.encode()).hexdigest() for t in groups}
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_mix_takes_every_target_to_the_word(docs, none):
    mix = mixing.Mix(block_words=16, shard_slots=50)
    rows = mixing.taken_words(docs, mix).collect()
    assert len(rows) == len(DOCUMENTS) and all(r.taken <= 3 * r.size for r in rows)
    by_target = Counter()
    for r in rows:
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_target.items())
    assert sum(r.size for r in rows) == sum(len(re.findall(r"[^ \t-\r]+", d[1] or "")) for d in DOCUMENTS)
    assert mixing.taken_words(none).count() == 0
    parts = mixing.mixed_documents(docs, mix).collect()
    assert sum(len(p.text.split()) for p in parts) == sum(by_target.values())
    assert all(p.text in LONG + " end" for p in parts if p.doc_id == 7)


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    for size in (1, 2, 37):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(size))


def test_shards_are_full_and_gapless(docs, none):
    rows = sharding.shard_documents(docs, shards=5).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(DOCUMENTS) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert sharding.shard_documents(none).count() == 0


def test_near_copies(spark, none):
    base = prose(300, 50).split()
    edited = base[:150] + ["changed"] + base[151:]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base)), (4, prose(300, 51)), (5, None), (6, ""), (7, "a b"), (8, "a c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(frame).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1), 8: (8, 1)}
    assert sorted(r.doc_id for r in near_dedup.deduplicated(frame).collect()) == [1, 4, 5, 7, 8]
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_in_one_crowded_band(spark, monkeypatch):
    """Every link counts, also between texts that are central nowhere."""
    monkeypatch.setattr(near_dedup, "bands", lambda text: [1])
    rng, template, texts = random.Random(5), prose(150, 52).split(), []

    def edited(words, edits):
        return [f"new{rng.random()}" if i in edits else w for i, w in enumerate(words)]

    for family in range(30):
        first = edited(template, rng.sample(range(150), 9))
        texts += [first, edited(first, rng.sample(range(150), family % 6 + 1))[: 150 - family % 4 * 6]]
    sets = [set(near_dedup.elements(" ".join(t)).tolist()) for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                want = [want[j] if c == want[i] else c for c in want]
    assert 30 < len(set(want)) < 50
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame).collect()}
    assert [got[i] for i in range(len(texts))] == [want.index(c) for c in want]


def test_benchmark_leaks_survive_small_edits(spark, docs, none):
    item = prose(30, 60)
    leaked = item[:70].upper() + "x" + item[71:]
    rows = [(1, prose(50, 61) + " " + item), (2, leaked + " " + prose(50, 62)), (3, prose(90, 63)), (4, None), (5, item[:40])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, ""), (6, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()} == {(1, 9), (2, 9)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(frame, benchmark).collect()) == [3, 4, 5]
    assert decontaminate.find_leaks(none, benchmark).count() == 0
    assert decontaminate.without_leaks(docs, benchmark).count() == len(DOCUMENTS)


def test_benchmark_leaks_are_whole_spans(spark):
    item, other = prose(40, 64), prose(40, 65)
    edited = item[:100] + "#" + item[101:]
    texts = [f"{prose(20, 66)} {item} {prose(30, 67)} {edited} {other}", prose(9, 68), item, f"{other[50:150]}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    spans = [(0, 1, texts[0].index(item), len(item)), (0, 1, texts[0].index(edited), len(item))]
    spans += [(0, 2, texts[0].index(other), len(other)), (2, 1, 0, len(item)), (3, 2, 0, 100)]
    got = decontaminate.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end - r.start) for r in got) == spans


def test_quality_on_held_out_rows(spark, none):
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = prose(60, 1000 + i) + (" you pathetic snarfling" if bad else "")
        rows.append((i, text))
        if i < 400:
            labels.append((i, 1, int(bad)))
    frame = spark.createDataFrame(rows + [(None, None), (601, "")], "doc_id long, text string")
    told = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.accepted(frame, quality.train(frame, told)).collect()}
    assert None in kept and 601 in kept
    held_out = range(400, 600)
    assert sum((i in kept) == (i % 4 != 0) for i in held_out) >= 190
    assert quality.accepted(none, quality.train(none, told)).count() == 0


def test_secrets(docs, none):
    ratios = secrets.log_ratios(secrets.labelled_samples(docs))
    rows = secrets.find_secrets(docs, ratios).collect()
    assert len(rows) == len(DOCUMENTS)
    found = [s for r in rows for s in r.base]
    assert [(s.kind, s.value) for s in found] == [("assign", 'token = "abcdef0123456789')]
    assert secrets.find_secrets(none, ratios).count() == 0


def test_personal_data_patterns(docs, none):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, None).collect()}
    text = TEXTS[52]
    spans = [s.split(":") for s in rows[52].base.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-2345"),
    ]
    assert personal_data.find_personal_data(none, None).count() == 0


def test_tagger_gradient_and_windows():
    model, rng = tagger.Tagger(3), np.random.default_rng(0)
    x, y = rng.integers(0, 99, (7, 4)), rng.integers(0, 3, (7, 4))
    _, slopes = model.slopes(x, y)
    for name, at in (("recurrent_f", (3, 2)), ("recurrent_b", (9, 1)), ("moves", (1, 2)), ("emit", (0, 1, 3))):
        value, losses = model.p[name][at], []
        for shift in (1e-5, -1e-5):
            model.p[name][at] = value + shift
            losses.append(model.slopes(x, y)[0])
        model.p[name][at] = value
        assert abs((losses[0] - losses[1]) / 2e-5 - slopes[name][at]) < 1e-5
    assert len(model.tag(["", "ab", LONG])) == 2 + len(LONG)


def test_huffman_round_trip():
    ids = np.minimum(np.random.default_rng(1).geometric(0.01, 50_000) - 1, 700).astype(np.uint32)
    for sample in (ids, ids[:1], ids[:129], ids[:0]):
        code = huffman.Code(huffman.code_lengths(np.bincount(sample, minlength=1)))
        assert (code.unpack(*code.pack(sample), len(sample)) == sample).all()
    lengths = huffman.code_lengths(np.array([1, 1, 2, 4, 8, 16, 32]), max_bits=4)
    assert lengths.max() == 4 and sum(2.0 ** -int(n) for n in lengths) <= 1


def test_chunks_merged_without_cutting_give_the_tokenizer_s_ids():
    """Made-up texts of letters, digits, symbols, contractions and white space."""
    rng = random.Random(5)
    pieces = ["the", "Straße", "niño", "éÿÀ", "x", "42", "007", ".", ",\n", "\n", "--", "<|endoftext|>", "it's", "'sa", "ª½",
              "µ", "“—”", "漢字", "\t", "\r\n", "\u3000", "_", "]{", " ", " ", " ", " ", " ", "  "]
    texts = ["", " ", "a", " a", "a ", *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000))]
    encoder = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder.unsplit is not encoder.tokenizer
    assert list(encoder.encode(pa.array(texts))) == encoder.whole(texts)


def test_token_files_and_counts(docs, none, spark, tmp_path):
    byte, word = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    token_files.write_token_files(docs, byte, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_documents(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    library, want = Tokenizer.from_file(byte), Counter()
    for d in DOCUMENTS:
        ids = library.encode(d[1] or "", add_special_tokens=False).ids + [0]
        want[d[0], len(ids), crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    token_files.write_token_files(none, byte, str(tmp_path / "none"))
    assert token_files.read_token_documents(spark, str(tmp_path / "none")).count() == 0

    library = Tokenizer.from_file(word)
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, word).collect())
    assert got == Counter((d[0], len(library.encode(d[1] or "", add_special_tokens=False).ids)) for d in DOCUMENTS)
