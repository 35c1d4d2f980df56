"""Reports on small made-up inputs, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from quarterdeck.operators import analytics, reports
from quarterdeck.schemas import FACTS, LANDED_DOCUMENT
from tests.helpers import multiset

REVENUE = "us-gaap:Revenues"
D = dt.date


def facts(spark, *rows):
    """Rows of (concept, unit, period end, value, filed, fp) of one company."""
    return spark.createDataFrame(
        [("1", "T", c, u, end, v, f"{filed}", filed, None, fp, "10-Q") for c, u, end, v, filed, fp in rows], FACTS
    )


def check(df, *want):
    assert multiset(df.collect()) == multiset(want)


def landing(day, body, cik="0000000001"):
    return (f"landing/{day}/CIK{cik}.json", dt.datetime(2026, 12, day, 23), body)


def test_growth_compares_adjacent_quarters_in_one_currency(spark):
    q1, q2, q3, q4 = D(2023, 3, 31), D(2023, 6, 30), D(2023, 9, 30), D(2023, 12, 31)
    got = analytics.revenue_growth(facts(
        spark,
        (REVENUE, "USD", q1, 10.0, q1, "Q1"), (REVENUE, "usd", q2, 15.0, q2, "Q2"),
        (REVENUE, "EUR", q3, 9.0, q3, "Q3"), (REVENUE, "USD", D(2023, 7, 1), 99.0, q3, "FY"),
        (REVENUE, "USD", q4, 30.0, q4, "Q4"),
    ))
    check(
        got,
        ("1", REVENUE, "USD", q1, 10.0, None, None, None), ("1", REVENUE, "USD", q2, 15.0, 10.0, 5.0, 0.5),
        ("1", REVENUE, "EUR", q3, 9.0, None, None, None), ("1", REVENUE, "USD", q4, 30.0, None, None, None),
    )


def test_restatements_stay_within_one_currency(spark):
    end, a, b = D(2023, 3, 31), D(2023, 5, 1), D(2024, 5, 1)
    got = analytics.restatement_impact(facts(
        spark, (REVENUE, "USD", end, 10.0, a, "Q1"), (REVENUE, "USD", end, 12.0, b, "Q1"), (REVENUE, "EUR", end, 7.0, b, "Q1")
    ))
    check(got, ("1", REVENUE, "USD", end, a, 10.0, b, 12.0, 2.0, 2), ("1", REVENUE, "EUR", end, b, 7.0, b, 7.0, 0.0, 1))


def test_unit_decides_only_against_a_later_filing(spark):
    a, b = D(2023, 5, 1), D(2024, 5, 1)
    got = analytics.concept_unit_mix(facts(
        spark,
        ("c", "USD", D(2023, 3, 31), 1.0, a, "Q1"), ("c", "EUR", D(2023, 3, 31), 1.0, b, "Q1"),
        ("c", "USD", D(2023, 6, 30), 1.0, b, "Q2"), ("c", "EUR", D(2023, 6, 30), 1.0, a, "Q2"),
    ))
    check(got, ("c", 2, 2, 0, 0, 1))


def test_value_history_opens_a_version_for_every_change(spark):
    end, days = D(2023, 3, 31), [D(2023, m, 1) for m in range(5, 10)]
    values = [5.0, 5.0, 6.0, 5.0, 5.0]
    rows = [("c", "USD", end, v, d, "Q1") for v, d in zip(values, days)]
    got = reports.fact_value_history(facts(spark, *rows, *rows, ("c", "USD", end, 1.0, days[2], "Q1"), ("c", "USD", end, 8.0, None, "Q1")))
    key = ("1", "c", "USD", end)
    check(got, (*key, 5.0, days[0], days[2]), (*key, 6.0, days[2], days[3]), (*key, 5.0, days[3], None))


def test_statement_takes_figures_of_one_currency(spark):
    end = D(2023, 3, 31)
    got = reports.income_statements(facts(
        spark,
        (REVENUE, "USD", end, None, end, "Q1"), ("us-gaap:SalesRevenueNet", "usd", end, 4.0, end, "Q1"),
        ("us-gaap:EarningsPerShareDiluted", "USD/shares", end, 0.5, end, "Q1"),
        ("us-gaap:GrossProfit", None, end, 2.0, end, "Q1"), ("other", "USD", end, 1.0, end, "Q1"),
    ))
    check(got, ("1", end, "USD", 4.0, None, None, None, 0.5), ("1", end, None, None, None, 2.0, None, None))


def test_year_adds_up_only_with_four_quarters(spark):
    ends = [D(2023, 3, 31), D(2023, 6, 30), D(2023, 9, 30), D(2023, 12, 31)]
    rows = [(REVENUE, "USD", e, 10.0, e, f"Q{i}") for i, e in enumerate(ends, 1)]
    late = D(2024, 2, 1)
    got = reports.annual_vs_quarterly_revenue(facts(
        spark, *rows, *rows,
        (REVENUE, "usd", ends[3], 40.5, late, "FY"), (REVENUE, "USD", ends[3], 99.0, None, "FY"),
        (REVENUE, "USD", D(2022, 12, 31), 7.0, late, "FY"), (REVENUE, "USD", D(2024, 3, 31), 30.0, late, "FY"),
    ))
    check(
        got,
        ("1", REVENUE, "USD", ends[3], 4, 40.0, 40.5, True),
        ("1", REVENUE, "USD", D(2022, 12, 31), 0, None, 7.0, None),
        ("1", REVENUE, "USD", D(2024, 3, 31), 3, 30.0, 30.0, None),
    )


def test_freshness_counts_calendar_days_between_kinds(spark):
    frame = spark.createDataFrame([landing(3, "{"), landing(1, "{}"), landing(1, "{}", "2"), ("odd.json", None, "{}")], LANDED_DOCUMENT)
    subs = spark.createDataFrame([landing(8, "{}")], LANDED_DOCUMENT)
    got = {r.cik: (r.facts_landed_at.day, r.submissions_landed_at, r.days_apart) for r in reports.document_freshness(frame, subs).collect()}
    assert got["0000000001"][0] == 3 and got["0000000001"][2] == 5
    assert got["2"] == (1, None, None) and len(got) == 2


def test_changes_compare_each_landing_with_the_valid_one_before(spark):
    def body(*observations):
        return json.dumps({"facts": {"ns": {"c": {"units": {"USD": list(observations)}}}, "skipped": 1}})

    one, two = {"end": "2023-03-31", "val": 1, "fy": 2023}, {"end": "2023-03-31", "val": 2.0, "fy": 2023, "form": None}
    docs = [
        landing(1, body(one, one)), landing(2, body(one)[:-1]), landing(3, body(two, one)), landing(4, "{}"),
        landing(4, body(one), "2"),
    ]
    got = reports.document_changes(spark.createDataFrame([*docs, docs[0]], LANDED_DOCUMENT)).collect()
    assert sorted((r.file_path.split("/")[1], r.val, r.change, r.n) for r in got) == [
        ("3", 1.0, "withdrawn", 1), ("3", 2.0, "added", 1), ("4", 1.0, "withdrawn", 1), ("4", 2.0, "withdrawn", 1),
    ]
    assert {(r.cik, r.concept, r.unit, r.period_end, r.fy, r.form) for r in got} == {("0000000001", "ns:c", "USD", "2023-03-31", 2023, None)}
