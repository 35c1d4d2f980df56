"""Language model, phrases, hard negatives and secrets against plain Python versions. All texts, names
and credentials are made up for these tests."""

import random
import re
import string
import time
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterdeck.llm import hard_negatives, language_model, mixing, personal_data, phrases, secrets

RNG = random.Random(11)
LANGUAGES = [["".join(RNG.choices(letters, k=RNG.randint(2, 7))) for _ in range(150)] for letters in ("abcdeghi", "lmnoprstu")]


def text_of(language, words, rng):
    chosen = rng.choices(LANGUAGES[language], [1 / (i + 1) for i in range(150)], k=words)
    return " ".join(w + rng.choice(["", "", "", ".", ",", "\n", " \t"]) for w in chosen)


def corpus():
    rng = random.Random(12)
    rows = [(i, text_of(i % 2, rng.randint(1, 120), rng), "ab"[i % 2], "x") for i in range(400)]
    long_text = " ".join(rng.choices(LANGUAGES[0], k=40_000))
    rows += [(400, None, "a", "x"), (401, "", "b", "x"), (402, " \t. ,\n", None, "x"), (403, long_text, "a", "x")]
    rows += [(404, "É Straße. new york city\x0b, new York\x00 city ¿qué? " * 9, None, "x"), rows[3], rows[3], (None, "nobody here", "a", "x")]
    return rows


CORPUS = corpus()
SCHEMA = "doc_id long, text string, lang string, word string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(CORPUS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) + [b"\n"]


def test_language_model_counts_exactly_and_beats_them(docs, none, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED", 500)  # so that many words go through the join
    held = lambda doc_id: doc_id is not None and doc_id % 7 == 2
    rows = language_model.text_scores(docs, F.col("doc_id") % 7 == 2).collect()
    counts = Counter(t for d in CORPUS if not held(d[0]) for t in tokens(d[1]))
    total, distinct, want = sum(counts.values()), len(counts), Counter()
    assert distinct > 600
    for doc_id, text, *_ in CORPUS:
        found = [counts[t] for t in tokens(text)]
        base = sum(log10((c + 1) / (total + distinct + 1)) for c in found)
        want[doc_id, held(doc_id), len(found), sum(c > 0 for c in found), total, round(base, 4)] += 1
    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows)
    assert got == want
    tests = [r for r in rows if r.held_out]
    assert sum(r.score for r in tests) > sum(r.base_score for r in tests)
    assert language_model.text_scores(none, F.lit(False)).count() == 0
    untrained = language_model.text_scores(docs.where("doc_id = 3"), F.lit(True)).collect()
    assert len(untrained) == 3 and all(r.n_known == 0 and r.base_score == 0 for r in untrained)


def test_model_chances_add_up_to_one():
    size = language_model.COMMON + language_model.SHARED
    model, rng = language_model.LogBilinear.start(np.full(size, 1 / size)), np.random.default_rng(3)
    model.train(rng.integers(0, 9, 5000), rng.integers(0, size, (language_model.CONTEXT, 5000)), np.full(size, 1 / size), rng)
    before = np.repeat(rng.integers(0, size, (language_model.CONTEXT, 1)), size, axis=1)
    assert abs((10 ** model.logs(np.arange(size), before)).sum() - 1) < 1e-4


def plain_collocations(rows, top, least):
    """All phrases counted outright."""
    f, n = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, " ".join(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if a >= least and " " in key[1]}
    best, inner = {}, set()
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        cuts = [(f[lang, " ".join(words[:k])], f[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        best[lang, phrase] = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = " ".join(words[i : i + size])
                if 100 * a >= 80 * f[lang, part]:
                    inner.add((lang, part))
    out = []
    for lang in n:
        ranked = sorted((-best[k][0], -frequent[k], k[1].encode()) for k in frequent if k[0] == lang and k not in inner)
        for rank, (score, a, phrase) in enumerate(ranked[:top], 1):
            _, _, l, r = best[lang, phrase.decode()]
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, sample", [(5, 2), (12, 40)])
def test_collocations(docs, none, least, sample):
    mining = phrases.Mining(least=least, sample=sample)
    got = sorted(tuple(r) for r in phrases.collocations(docs, 50, mining).collect())
    assert got == plain_collocations(CORPUS, 50, least) and len(got) > 20
    assert phrases.collocations(none).count() == 0


def vectors():
    """Vectors around a few centres, so that anchors are near their parents, and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(i % 5 % 3), (centres[i % 4] + rng.normal(size=8) / 20).round(2).tolist(), "x") for i in range(300)]
    rows += [(300, 1, None, "x"), (301, None, [1.0] * 8, "x"), (310, 0, [float("nan")] * 8, "x"), (311, 1, [None] * 8, "x")]
    return rows + [(320, 1, [0.0] * 8, "x"), (330, 2, [1.0], "x"), (331, 7, [2.0] * 8, "x"), rows[7], (None, 1, [1.0] * 8, "x")]


@pytest.mark.parametrize("scale", [1, 1e6])
def test_hard_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 16)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 6)
    rows = [(i, label, v and [x if x is None else x * scale for x in v], s) for i, label, v, s in vectors()]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score string").repartition(3)
    usable = [r for r in rows if None not in r[:3] and all(x is not None and x == x for x in r[2])]
    whole = [(i, label, [int(np.floor(x * 256)) for x in v]) for i, label, v, _ in usable]
    want = []
    for anchor, label, a in {r[0]: r for r in whole if r[0] % 10 == 0}.values():
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in whole if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [(-s, i) for s, i, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            want += [(anchor, positive, k, i, -p, s) for k, (s, i) in enumerate(inside[:10], 1)]
    got = hard_negatives.hard_negatives(frame, every=10).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100
    assert hard_negatives.hard_negatives(frame.where("vec_id < 0")).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(5)
    english = (
        "the reader of a document table opens the local index and writes every account value to the buffer while a "
        "server handles the request of each user through the service manager factory builder and closes the session"
    ).split()
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=30)) for _ in range(60)]
    texts = [" ".join(rng.choices(english, k=200)) + f' token = "{key}"' for key in keys]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secrets.log_ratios(secrets.labelled_samples(frame))
    names = ["".join(w.title() for w in rng.sample(english, 4)) for _ in range(40)]
    names += ["/" + "/".join(rng.sample(english, 4)) for _ in range(40)] + ["_".join(rng.sample(english, 4)) for _ in range(40)]
    names = [n for n in names if len(n) >= 16]
    held_out = ["".join(rng.choices(string.ascii_letters + string.digits, k=30)) for _ in range(60)]
    rows = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(names + held_out)], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.added] for r in secrets.find_secrets(rows, ratios).collect()}
    assert sum(bool(found[i]) for i in range(len(names))) <= 0.05 * len(names)
    assert sum(found[len(names) + i] == [v] for i, v in enumerate(held_out)) >= 0.95 * len(held_out)

    long_text = " ".join(rng.choices(names, k=60_000)) + f" {held_out[0]}"
    start = time.monotonic()
    row = secrets.find_secrets(spark.createDataFrame([(1, long_text)], "doc_id long, text string"), ratios).first()
    assert time.monotonic() - start < 60
    last = row.added[-1]
    assert (last.value, last.start, last.end) == (held_out[0], len(long_text) - 30, len(long_text))


def test_tagger_finds_loosened_forms(spark):
    rng = random.Random(6)
    texts = [
        f"{text_of(0, 12, rng)} call +{rng.randint(1, 9)} {rng.randint(200, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {text_of(1, 9, rng)}"
        for _ in range(300)
    ] + [text_of(1, 40, rng) for _ in range(300)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    samples = personal_data.snippets(frame, bound=200)
    assert 150 < sum(bool(s[1]) for s in samples) < 300
    trained = personal_data.train_tagger(samples)
    numbers = [f"{rng.randint(1, 9)} {rng.randint(200, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}" for _ in range(50)]
    tests = [(i, f"{text_of(0, 10 + 7 * i, rng)} call {n} {text_of(1, 9, rng)}") for i, n in enumerate(numbers)]
    rows = personal_data.find_personal_data(spark.createDataFrame(tests, "doc_id long, text string"), trained).collect()
    assert sum("like_phone" in r.added for r in rows) >= 40
    clean = spark.createDataFrame([(i, text_of(0, 80, rng)) for i in range(50)], "doc_id long, text string")
    assert sum(bool(r.added) for r in personal_data.find_personal_data(clean, trained).collect()) <= 2


def test_mix_of_very_many_sources(spark):
    """One source holds nearly everything, thousands hold a few words each."""
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), "id")).alias("source"),
        F.repeat(F.lit("word "), F.when(F.col("id") % 3 == 0, 300).otherwise(3)).alias("text"),
    )
    taken = mixing.taken_words(rows).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    by_size = {r.source_size: r for r in taken}
    assert by_size[3].taken == 4000 * 9 and abs(by_size[600_000].taken - by_size[600_000].target) <= 1
