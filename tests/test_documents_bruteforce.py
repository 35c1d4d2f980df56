"""Document jobs against a plain-Python reading of the same landed files.

The Python side decodes every body with the json module (which keeps key order) and walks
it directly; the Spark jobs must produce the same multisets of rows.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import duckdb
import pytest

from quarterdeck.functions.columns import CORE_CONCEPTS
from quarterdeck.plans import ingest
from quarterdeck.sources.tables import table_path
from tests.helpers import scale_root

SCALES = ["sf0.01", "odd"]


def _rows(root, name, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{table_path(root, name)}')").fetchall()


def _cik_of(path):
    m = re.search(r"CIK([0-9]+)\.json$", path)
    return m.group(1) if m else None


def _parse(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def _latest_valid(root, name):
    best = {}
    for path, landed, body in _rows(root, name, "file_path, landed_at, body"):
        cik, doc = _cik_of(path), _parse(body)
        if cik is None or doc is None:
            continue
        if cik not in best or (landed, path) > best[cik][0]:
            best[cik] = ((landed, path), doc)
    return {cik: doc for cik, (_, doc) in best.items()}


def _available(doc):
    facts = doc.get("facts") or {}
    if not isinstance(facts, dict):
        return []
    return [f"{ns}:{name}" for ns, v in facts.items() if isinstance(v, dict) for name in v]


def _choice(available):
    core = [c for c in available if c in CORE_CONCEPTS]
    if core:
        return 1, core
    rev = [c for c in available if any(t in c.lower() for t in ("revenue", "sales"))][:2]
    inc = [c for c in available if any(t in c.lower() for t in ("income", "earnings"))][:2]
    kw = list(dict.fromkeys(rev + inc))
    if kw:
        return 2, kw
    return (3, available[:5]) if available else (0, [])


def _directory(root):
    entries = sorted(_rows(root, "company_tickers", "entry_key, cik_str, ticker"), key=lambda r: int(r[0]))
    out = {}
    for _, cik, ticker in entries:
        if ticker is not None:
            out[ticker.upper()] = str(cik).zfill(10)
    return out


def _companies(root):
    directory = _directory(root)
    pairs = set()
    for _, tickers in _rows(root, "watchlist", "request_id, tickers"):
        for item in tickers.split(","):
            t = item.strip(" \t\r\n\f\v").upper()
            if t in directory:
                pairs.add((t, directory[t]))
    return pairs


def _num(v):
    return None if v is None else float(v)


def _observations(doc, concepts):
    for ns, facts in (doc.get("facts") or {}).items():
        if not isinstance(facts, dict):
            continue
        for name, body in facts.items():
            concept = f"{ns}:{name}"
            if concept not in concepts or not isinstance(body, dict):
                continue
            for unit, arr in (body.get("units") or {}).items():
                for i, ob in enumerate(arr, start=1):
                    yield concept, unit, i, ob


def _period_end(ob):
    end = ob.get("end")
    if end not in (None, ""):
        return str(end)
    fy = ob.get("fy")
    if fy not in (None, "", 0):
        return str(fy)
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_available_and_selected_concepts(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    docs = _latest_valid(root, "companyfacts_docs")
    want_avail, want_sel = Counter(), Counter()
    for cik, doc in docs.items():
        avail = _available(doc)
        want_avail.update((cik, i, c) for i, c in enumerate(avail, start=1))
        tier, chosen = _choice(avail)
        want_sel.update((cik, c, tier) for c in chosen)
    got_avail = Counter(tuple(r) for r in ingest.available_concepts(spark, root).collect())
    got_sel = Counter(tuple(r) for r in ingest.selected_concepts(spark, root).collect())
    assert got_avail == want_avail
    assert got_sel == want_sel
    tiers = {1: ingest.select_core_concepts, 2: ingest.select_keyword_concepts, 3: ingest.select_first_concepts}
    for tier, job in tiers.items():
        want = Counter((cik, c) for cik, c, t in want_sel.elements() if t == tier)
        assert Counter(tuple(r) for r in job(spark, root).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_company_facts_and_summary(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    docs = _latest_valid(root, "companyfacts_docs")
    want, summary = Counter(), Counter()
    for ticker, cik in _companies(root):
        doc = docs.get(cik)
        n_rows, tier, n_core = 0, 0, 0
        if doc is not None:
            avail = _available(doc)
            tier, chosen = _choice(avail)
            n_core = len([c for c in avail if c in CORE_CONCEPTS]) if tier else 0
            for concept, unit, _, ob in _observations(doc, set(chosen)):
                pe = _period_end(ob)
                if pe is None:
                    continue
                n_rows += 1
                fy = ob.get("fy")
                want[(cik, ticker, concept, unit, pe, _num(ob.get("val")), ob.get("accn"),
                      None if fy is None else int(fy), ob.get("fp"), ob.get("form"), ob.get("filed"))] += 1
        summary[(cik, ticker, tier, n_core, n_rows)] += 1
    got = Counter()
    for r in ingest.flatten_company_facts(spark, root).collect():
        row = list(r)
        row[5] = _num(row[5])
        got[tuple(row)] += 1
    assert got == want
    assert Counter(tuple(r) for r in ingest.ingest_summary(spark, root).collect()) == summary


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_period_end(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    want = Counter()
    for cik, doc in _latest_valid(root, "companyfacts_docs").items():
        for concept, unit, i, ob in _observations(doc, set(_available(doc))):
            pe = _period_end(ob)
            if pe is not None:
                want[(cik, concept, unit, i, pe)] += 1
    assert Counter(tuple(r) for r in ingest.resolve_period_end(spark, root).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_submissions(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    docs = _latest_valid(root, "submissions_docs")
    want = Counter()
    for ticker, cik in _companies(root):
        doc = docs.get(cik)
        if doc is None:
            continue
        name = doc.get("companyName", "")
        recent = (doc.get("filings") or {}).get("recent") or {}
        acc = recent.get("accessionNumber") or []

        def at(key, i):
            arr = recent.get(key) or []
            return arr[i] if i < len(arr) else None

        for i, a in enumerate(acc):
            want[(cik, ticker, name if name is not None else "", a, at("form", i), at("filingDate", i), at("reportDate", i))] += 1
    assert Counter(tuple(r) for r in ingest.flatten_submissions(spark, root).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_landed_documents_and_quarantine(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    want, bad = Counter(), Counter()
    for table, kind in (("companyfacts_docs", "companyfacts"), ("submissions_docs", "submissions")):
        for path, landed, body in _rows(root, table, "file_path, landed_at, body"):
            cik, valid = _cik_of(path), _parse(body) is not None
            want[(path, kind, cik, valid)] += 1
            if cik is None:
                bad[(path, kind, None, "bad_name")] += 1
            elif not valid:
                bad[(path, kind, cik, "invalid_json")] += 1
    got = Counter((r.file_path, r.kind, r.cik, r.valid) for r in ingest.read_landed_documents(spark, root).collect())
    assert got == want
    assert Counter(tuple(r) for r in ingest.quarantine_bad_documents(spark, root).collect()) == bad


@pytest.mark.parametrize("scale", SCALES)
def test_keep_selected_concepts(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    chosen = set()
    for cik, doc in _latest_valid(root, "companyfacts_docs").items():
        chosen.update((cik, c) for c in _choice(_available(doc))[1])
    raw = _rows(root, "raw_companyfacts", "*")
    want = Counter(tuple(r) for r in raw if (r[0], r[2]) in chosen)
    assert Counter(tuple(r) for r in ingest.keep_selected_concepts(spark, root).collect()) == want
