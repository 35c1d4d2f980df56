"""Approximate aggregates within their stated error, and streams that survive a restart."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import directory, flatten
from quarterdeck.plans import raw
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir
from quarterdeck.streaming import documents as doc_stream
from quarterdeck.streaming import raw_load
from tests.helpers import scale_root


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_filings_error(spark, data_dir, scale):
    root = scale_root(data_dir, scale)
    got = {r.cik: (r.approx_filings, r.n_rows) for r in raw.approx_distinct_filings(spark, root).collect()}
    exact = {
        r.cik: (r.n, r.rows)
        for r in read_table(spark, root, "raw_companyfacts")
        .groupBy("cik")
        .agg(F.count_distinct("accn").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert set(got) == set(exact)
    errors = [abs(got[c][0] - exact[c][0]) / max(exact[c][0], 1) for c in exact]
    assert all(got[c][1] == exact[c][1] for c in exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _land_in_two_parts(df, day_col, path):
    days = sorted(r[0] for r in df.select(day_col.alias("d")).distinct().collect())
    half = len(days) // 2 or 1
    return [
        lambda: df.filter(day_col.isin(days[:half])).coalesce(1).write.mode("append").parquet(path),
        lambda: df.filter(day_col.isin(days[half:])).coalesce(1).write.mode("append").parquet(path),
    ]


def test_document_stream_restart_matches_batch(spark, sf001):
    base = new_work_dir(spark, "test-stream-docs")
    docs = read_table(spark, sf001, "companyfacts_docs")
    d = directory.ticker_directory(read_table(spark, sf001, "company_tickers"))
    companies = directory.requested_companies(directory.resolve_watchlist(read_table(spark, sf001, "watchlist"), d))
    for land in _land_in_two_parts(docs, F.to_date("landed_at").cast("string"), f"{base}/src"):
        land()
        stream = doc_stream.landed_document_stream(spark, f"{base}/src")
        doc_stream.start_document_ingest(stream, companies, f"{base}/out", f"{base}/bad", f"{base}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in doc_stream.read_ingested_rows(spark, f"{base}/out").collect())
    want = Counter(tuple(r) for r in flatten.flatten_company_facts(docs, companies).collect())
    assert got == want
    assert spark.read.parquet(f"{base}/bad").count() == docs.count() - docs.filter("body like '%}'").count()


def test_raw_load_stream_restart_keeps_every_row_once(spark, sf001):
    base = new_work_dir(spark, "test-stream-raw")
    rows = read_table(spark, sf001, "raw_companyfacts")
    for land in _land_in_two_parts(rows, F.col("batch_date"), f"{base}/src"):
        land()
        raw_load.start_raw_load(raw_load.raw_fact_stream(spark, f"{base}/src"), f"{base}/table", f"{base}/ckpt").awaitTermination()
    assert raw_load.read_staged_table(spark, f"{base}/table").count() == rows.count()


def test_landed_json_file_stream_restart_matches_batch(spark, sf001, tmp_path):
    from quarterdeck.sources.landed_files import landed_json_stream, read_landed_json

    base = new_work_dir(spark, "test-stream-json")
    docs = read_table(spark, sf001, "companyfacts_docs").orderBy("landed_at").collect()
    d = directory.ticker_directory(read_table(spark, sf001, "company_tickers"))
    companies = directory.requested_companies(directory.resolve_watchlist(read_table(spark, sf001, "watchlist"), d))
    landing = tmp_path / "landing"
    landing.mkdir()
    half = len(docs) // 2
    for part in (docs[:half], docs[half:]):
        for doc in part:
            (landing / doc.file_path.split("/")[-1]).write_text(doc.body, encoding="utf-8")
        stream = landed_json_stream(spark, str(landing))
        doc_stream.start_document_ingest(stream, companies, f"{base}/out", f"{base}/bad", f"{base}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in doc_stream.read_ingested_rows(spark, f"{base}/out").collect())
    want = Counter(tuple(r) for r in flatten.flatten_company_facts(read_landed_json(spark, str(landing)), companies).collect())
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filing_lag_quantiles_rank_error(spark, data_dir, scale):
    from quarterdeck.plans import facts, warehouse

    root = scale_root(data_dir, scale)
    lags = defaultdict(list)
    for r in warehouse.quarterly_facts(spark, root).collect():
        if r.filed is not None and r.period_end_date is not None:
            lags[r.cik].append((r.filed - r.period_end_date).days)
    got = {r.cik: r for r in facts.filing_lag_by_company(spark, root).collect()}
    assert set(got) == set(lags)
    for cik, xs in lags.items():
        xs.sort()
        r, n = got[cik], len(xs)
        assert (r.n_facts, r.max_lag_days) == (n, xs[-1])
        assert abs(r.avg_lag_days - sum(xs) / n) < 1e-6
        for q, v in ((0.5, r.p50_lag_days), (0.95, r.p95_lag_days)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v) - 1
            assert lo <= hi and lo - max(0.01 * n, 1) <= q * n <= hi + 1 + max(0.01 * n, 1)


def test_document_stream_keeps_each_companys_newest_document(spark):
    import datetime as dt
    import json

    base = new_work_dir(spark, "test-stream-relanded")
    companies = spark.createDataFrame([("T", "0000000001")], "ticker string, cik string")

    def doc(day, value):
        # Made-up facts document; each landing reports a different value.
        body = {"facts": {"us-gaap": {"Revenues": {"units": {"USD": [{"end": "2023-03-31", "val": value, "fy": 2023}]}}}}}
        return (f"landing/{day}/companyfacts/CIK0000000001.json", dt.datetime(2027, 1, int(day[-2:])), json.dumps(body))

    schema = "file_path string, landed_at timestamp, body string"
    truncated = ("landing/20270103/companyfacts/CIK0000000001.json", dt.datetime(2027, 1, 3), '{"facts": ')
    for rows in ([doc("20270101", 1)], [doc("20270102", 2)], [truncated]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/src")
        stream = doc_stream.landed_document_stream(spark, f"{base}/src")
        doc_stream.start_document_ingest(stream, companies, f"{base}/out", f"{base}/bad", f"{base}/ckpt").awaitTermination()
    got = [(r.cik, float(r.val)) for r in doc_stream.read_ingested_rows(spark, f"{base}/out").collect()]
    assert got == [("0000000001", 2.0)]
