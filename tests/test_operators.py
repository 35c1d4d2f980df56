"""Hand-built edge cases for each operator. Tickers, ids and documents here are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quarterdeck.operators import analytics, directory, flatten, maintenance, models, quality
from quarterdeck.schemas import FACTS, HISTORY, RAW_FACTS


def _docs(spark, bodies: dict[str, object]):
    rows = [
        (f"landing/20270110/companyfacts/CIK{cik}.json", dt.datetime(2027, 1, 10), b if isinstance(b, str) else json.dumps(b))
        for cik, b in bodies.items()
    ]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def _tickers(spark, entries):
    return spark.createDataFrame(
        [(str(i), cik, t, None) for i, (t, cik) in enumerate(entries)],
        "entry_key string, cik_str bigint, ticker string, title string",
    )


def _facts_doc(facts):
    return {"cik": 1, "entityName": "Example", "facts": facts}


def _units(*obs):
    return {"units": {"USD": list(obs)}}


def test_ticker_directory_pads_and_last_entry_wins(spark):
    d = directory.ticker_directory(
        _tickers(spark, [("QQZA", 41), ("abc", 1), ("ABC", 2), ("BIG", 12345678901)])
    )
    got = {r.ticker: r.cik for r in d.collect()}
    assert got == {"QQZA": "0000000041", "ABC": "0000000002", "BIG": "12345678901"}


def test_resolve_watchlist_trims_upper_cases_and_keeps_repeats(spark):
    d = directory.ticker_directory(_tickers(spark, [("ABC", 7)]))
    wl = spark.createDataFrame([(1, dt.datetime(2027, 1, 1), " abc ,NOPE,\tABC\n,,")], "request_id bigint, requested_at timestamp, tickers string")
    got = sorted(tuple(r) for r in directory.resolve_watchlist(wl, d).collect())
    assert got == [(1, 1, "ABC", "0000000007"), (1, 3, "ABC", "0000000007")]
    unknown = [tuple(r) for r in directory.unknown_watchlist_tickers(wl, d).collect()]
    assert unknown == [(1, 2, "NOPE")]


def test_flatten_empty_document_gives_no_rows(spark):
    docs = _docs(spark, {"0000000041": {}})
    companies = spark.createDataFrame([("QQZA", "0000000041")], "ticker string, cik string")
    assert flatten.flatten_company_facts(docs, companies).count() == 0
    summary = flatten.ingest_summary(docs, companies).collect()
    assert [(r.tier, r.n_core, r.n_rows) for r in summary] == [(0, 0, 0)]


def test_flatten_keeps_every_unit_and_fills_missing_fields_with_null(spark):
    units = {
        "USD": [{"end": "2021-06-30", "val": 7.5, "fp": "Q2", "form": "10-Q"}, {"val": 3, "fy": 2020}, {"val": 9}],
        "EUR": [{"end": "2021-06-30", "accn": "x-1", "filed": "2021-08-02"}],
    }
    docs = _docs(spark, {"0000000041": _facts_doc({"us-gaap": {"GrossProfit": {"units": units}}})})
    companies = spark.createDataFrame([("QQZA", "0000000041"), ("QQZB", "0000000041")], "ticker string, cik string")
    got = {
        (r.ticker, r.unit, r.period_end_date, r.val, r.accn, r.fy, r.fp, r.form, r.filed)
        for r in flatten.flatten_company_facts(docs, companies).collect()
    }
    assert got == {
        row
        for t in ("QQZA", "QQZB")
        for row in (
            (t, "USD", "2021-06-30", "7.5", None, None, "Q2", "10-Q", None),
            (t, "USD", "2020", "3", None, 2020, None, None, None),
            (t, "EUR", "2021-06-30", None, "x-1", None, None, None, "2021-08-02"),
        )
    }


def test_period_end_falls_back_to_fiscal_year_and_drops_otherwise(spark):
    doc = _facts_doc({"x": {"A": _units({"end": "", "fy": 2023, "val": 1}, {"val": 2}, {"fy": 0, "val": 3}, {"end": "2024-03-31", "val": 4})}})
    got = sorted((r.obs_index, r.period_end_date) for r in flatten.resolve_period_end(_docs(spark, {"0000000001": doc})).collect())
    assert got == [(1, "2023"), (4, "2024-03-31")]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_FACTS)


def _raw_row(period="2023-03-31", val="1", unit="USD", filed="2023-05-01", fp="Q1", form="10-Q", accn="a", cik="0000000001", concept="c"):
    return (cik, "t", concept, unit, period, val, accn, 2023, fp, form, filed)


def test_staging_keeps_rows_with_bad_dates_and_values(spark):
    staged = models.stage_company_facts(_raw(spark, [_raw_row(period="2023-02-30", val="n/a"), _raw_row(period="2023", val="1.5e3")])).collect()
    assert [(r.period_end_date, r.value) for r in staged] == [(None, None), (None, 1500.0)]


def _kept_unit(spark, rows):
    return [r.unit for r in models.dedupe_facts(models.stage_company_facts(_raw(spark, rows))).collect()]


def test_dedupe_prefers_usd_units_over_recency(spark):
    assert _kept_unit(spark, [
        _raw_row(unit="USD", filed="2023-01-01"), _raw_row(unit="USD/shares", filed="2023-02-01"), _raw_row(unit="EUR", filed="2023-03-01"),
    ]) == ["USD"]
    assert _kept_unit(spark, [_raw_row(unit="usd/shares", filed="2023-01-01"), _raw_row(unit="EUR", filed="2023-02-01")]) == ["EUR"]
    kept = models.dedupe_facts(models.stage_company_facts(_raw(spark, [
        _raw_row(filed="2023-01-01", accn="x"), _raw_row(filed="2024-01-01", accn="y"), _raw_row(filed=None, accn="z"),
    ]))).collect()
    assert [r.accn for r in kept] == ["y"]


def test_quarterly_filter_runs_after_dedupe(spark):
    rows = [
        _raw_row(fp="FY", form="10-K", concept="a"), _raw_row(fp="Q1", form="10-Q/A", concept="b"),
        _raw_row(fp=None, form="10-Q", concept="c"), _raw_row(fp="FY", form="10-K/A", concept="d"),
        _raw_row(fp=None, form=None, concept="e"),
        _raw_row(fp="FY", form="10-K", concept="f", filed="2023-01-01"), _raw_row(fp="FY", form="10-K/A", concept="f", filed="2023-06-01"),
    ]
    staged = models.stage_company_facts(_raw(spark, rows))
    got = sorted(r.concept for r in models.quarterly_facts(models.dedupe_facts(staged)).collect())
    assert got == ["a", "b", "c"]
    dropped = models.dropped_amended_periods(staged).collect()
    assert [(r.concept, r.kept_form, r.n_passing) for r in dropped] == [("f", "10-K/A", 1)]


def test_dim_company_picks_smallest_ticker(spark):
    subs = spark.createDataFrame(
        [("1", None, "n", "a1", "10-Q", "2023-01-01", ""), ("1", "B", "n", "a2", "10-Q", "2023-01-02", ""),
         ("1", "a", "n", "a3", "10-Q", "2023-01-03", ""), ("2", None, "m", "a4", "8-K", "", None)],
        "cik string, ticker string, company_name string, accession_no string, form string, filed string, report_period string",
    )
    got = {r.cik: r.ticker for r in models.dim_company(models.stage_submissions(subs)).collect()}
    assert got == {"1": "A", "2": None}


def test_ttm_counts_rows_and_skips_nulls(spark):
    def ttm(values):
        rows = [("1", "us-gaap:Revenues", dt.date(2020, 3 * i + 3, 1) if i < 3 else dt.date(2021, i - 2, 1), v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "cik string, concept string, period_end_date date, value double")
        return [r.ttm_revenue for r in analytics.ttm_revenue(df).orderBy("period_end_date").collect()]

    assert ttm([10.0, 20.0, 30.0, 40.0, 50.0]) == [10, 30, 60, 100, 140]
    assert ttm([10.0, None, 30.0]) == [10, 10, 40]


def test_unique_and_relationship_checks(spark):
    keys = spark.createDataFrame([("1",), ("1",), ("2",), (None,), (None,)], "cik string")
    assert [tuple(r) for r in quality.check_unique(keys, "cik").collect()] == [("1", 2)]
    child = spark.createDataFrame([("1",), ("9",), ("9",), (None,)], "cik string")
    parent = spark.createDataFrame([("1",)], "cik string")
    assert quality.check_relationship(child, "cik", parent, "cik").count() == 2


def _facts(spark, dates):
    rows = [("1", "t", f"c{i}", "USD", d, 1.0, "a", None, 2023, "Q1", "10-Q") for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, FACTS)


def test_incremental_mark_cases(spark):
    cands = _facts(spark, [dt.date(1999, 12, 31), dt.date(2000, 1, 1), dt.date(2023, 3, 31), dt.date(2023, 6, 30), None])

    def appended(existing):
        return sorted(str(r.period_end_date) for r in maintenance.incremental_facts(cands, existing).collect())

    assert len(appended(None)) == 5
    assert appended(spark.createDataFrame([], FACTS)) == ["2023-03-31", "2023-06-30"]
    assert appended(_facts(spark, [dt.date(2023, 3, 31)])) == ["2023-06-30"]
    assert appended(_facts(spark, [dt.date(2023, 6, 30)])) == []


def test_snapshot_history_over_five_runs(spark):
    history = spark.createDataFrame([], HISTORY)
    runs = [("Old", dt.date(2023, 1, 10)), ("New", dt.date(2023, 1, 10)), ("New", dt.date(2023, 4, 10)), ("New", dt.date(2023, 7, 10)), None]
    for run in runs:
        state = spark.createDataFrame([("1",) + run] if run else [], "cik string, company_name string, filed date")
        history = spark.createDataFrame(maintenance.snapshot_history(history, maintenance.single_step(state)).collect(), HISTORY)
    got = sorted((r.company_name, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [
        ("New", dt.date(2023, 4, 10), dt.date(2023, 7, 10)),
        ("New", dt.date(2023, 7, 10), None),
        ("Old", dt.date(2023, 1, 10), dt.date(2023, 4, 10)),
    ]
    assert history.select("scd_id").distinct().count() == 3


def test_daily_replay_equals_one_run_per_day(spark):
    """Folding the daily runs into one pass gives the same history as running them in turn."""
    subs = [
        ("1", "A", dt.date(2023, 1, 1), "20240101"), ("1", "A", dt.date(2023, 3, 1), "20240102"),
        ("1", "B", dt.date(2023, 2, 1), "20240103"), ("2", "C", None, "20240101"),
        ("2", "C", dt.date(2023, 5, 1), "20240103"), ("3", "D", dt.date(2023, 6, 1), "20240102"),
    ]
    df = spark.createDataFrame(subs, "cik string, company_name string, filed date, batch_date string")
    start = spark.createDataFrame(
        [("3", "D", dt.date(2023, 1, 1), "s3", dt.date(2023, 1, 1), dt.date(2023, 1, 1), None)], HISTORY
    )
    folded = maintenance.snapshot_history(start, maintenance.daily_states(df))
    stepwise = start
    for day in ["20240101", "20240102", "20240103"]:
        state = models.company_state(df.filter(F.col("batch_date") <= day))
        stepwise = spark.createDataFrame(maintenance.snapshot_history(stepwise, maintenance.single_step(state)).collect(), HISTORY)
    def key(r):
        return (r.cik, str(r.valid_from), str(r.valid_to), str(r.filed))

    assert sorted(map(key, folded.collect())) == sorted(map(key, stepwise.collect()))


def test_odd_document_shapes_never_stop_the_job(spark):
    # Made-up documents with malformed parts; the well-formed fact must still come through.
    good = _units({"end": "2023-03-31", "val": 7, "fy": 2023, "fp": "Q1", "form": "10-Q"})
    bodies = {
        "0000000001": {"facts": 7},
        "0000000002": {"facts": {"ns": "text", "us-gaap": {"Revenues": good}}},
        "0000000003": {"facts": {"us-gaap": {"Revenues": {"units": "x"}, "GrossProfit": good}}},
        "0000000004": {"facts": {"us-gaap": {"Revenues": {"units": {"USD": 5}}, "NetIncomeLoss": good}}},
        "0000000005": '{"facts": {"us-gaap": {"Revenues": ',
        "0000000006": "[1, 2, 3]",
    }
    docs = _docs(spark, bodies)
    companies = spark.createDataFrame([(f"T{i}", cik) for i, cik in enumerate(bodies)], "ticker string, cik string")
    rows = flatten.flatten_company_facts(docs, companies).collect()
    got = sorted((r.cik, r.concept) for r in rows)
    assert ("0000000002", "us-gaap:Revenues") in got
    assert ("0000000003", "us-gaap:GrossProfit") in got
    assert ("0000000004", "us-gaap:NetIncomeLoss") in got
    assert not any(cik in ("0000000001", "0000000005", "0000000006") for cik, _ in got)
    summary = {r.cik: r.tier for r in flatten.ingest_summary(docs, companies).collect()}
    assert summary["0000000001"] == 0 and summary["0000000005"] == 0 and summary["0000000006"] == 0
    assert flatten.resolve_period_end(docs).count() >= 3


def test_latest_valid_document_is_chosen_per_company(spark):
    from quarterdeck.operators.documents import latest_valid_documents

    # Made-up landings: company 1 has an older valid file and a newer truncated one;
    # company 2 has two valid files; company 3 only a broken one.
    rows = [
        ("a/CIK0000000001.json", dt.datetime(2027, 1, 1), '{"facts": {}}'),
        ("b/CIK0000000001.json", dt.datetime(2027, 1, 2), '{"facts": {'),
        ("a/CIK0000000002.json", dt.datetime(2027, 1, 1), '{"facts": {}}'),
        ("b/CIK0000000002.json", dt.datetime(2027, 1, 3), '{"facts": {"x": {}}}'),
        ("a/CIK0000000003.json", dt.datetime(2027, 1, 1), "not json"),
    ]
    docs = spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")
    got = sorted((r.cik, r.file_path) for r in latest_valid_documents(docs).collect())
    assert got == [("0000000001", "a/CIK0000000001.json"), ("0000000002", "b/CIK0000000002.json")]


def test_late_rows_and_restatements_need_a_full_refresh(spark):
    def fact(cik, day, value):
        return (cik, "t", "c", "USD", day, value, "a", None, 2023, "Q1", "10-Q")

    existing = spark.createDataFrame([fact("1", dt.date(2023, 6, 30), 10.0)], FACTS)
    candidates = spark.createDataFrame(
        [fact("1", dt.date(2023, 6, 30), 12.0), fact("2", dt.date(2023, 3, 31), 5.0), fact("1", dt.date(2023, 9, 30), 3.0)],
        FACTS,
    )
    appended = [(r.cik, r.period_end_date) for r in maintenance.incremental_facts(candidates, existing).collect()]
    assert appended == [("1", dt.date(2023, 9, 30))]
    missed = sorted((r.cik, r.reason, r.old_value) for r in maintenance.incremental_missed_rows(candidates, existing).collect())
    assert missed == [("1", "restated", 10.0), ("2", "missing", None)]
    assert maintenance.incremental_facts(candidates, None).count() == 3


def test_a_document_landed_again_under_its_path_counts_once(spark):
    """The second landing replaces the first; a broken third one does not. Made-up documents."""
    from quarterdeck.operators.documents import latest_valid_documents

    path = "raw/companyfacts/CIK0000000001.json"
    bodies = ['{"facts": {}}', '{"facts": {"a": {}}}', "{broken"]
    rows = [(path, dt.datetime(2024, 1, day), body) for day, body in enumerate(bodies, 1)]
    docs = spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")
    assert [r.body for r in latest_valid_documents(docs).collect()] == [bodies[1]]
