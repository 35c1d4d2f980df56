"""Build reports and checks: counts, smoke checks passing and failing, type and sample checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterdeck.functions.columns import half_up_gigabytes, strict_double
from quarterdeck.operators import models, quality
from quarterdeck.operators.documents import is_valid_object
from quarterdeck.plans import facts, warehouse
from quarterdeck.schemas import FACTS
from quarterdeck.sources import fact_store
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir


def test_build_star_schema_counts(spark, sf001):
    got = {r.relation: r.n_rows for r in warehouse.build_star_schema(spark, sf001).collect()}
    raw = read_table(spark, sf001, "raw_companyfacts")
    subs = read_table(spark, sf001, "raw_submissions")
    staged = models.stage_company_facts(raw)
    assert got["stg_companyfacts"] == raw.count()
    assert got["stg_submissions"] == subs.count()
    assert got["int_companyfacts_normalized"] == staged.select("cik", "concept", "period_end_date").distinct().count()
    assert got["dim_company"] == subs.select("cik").distinct().count()
    assert got["dim_concept"] == raw.select("concept").distinct().count()
    assert got["fct_financials_quarterly"] == warehouse.quarterly_facts(spark, sf001).count()


def test_smoke_checks_pass_on_a_build_and_flag_a_bad_layout(spark, sf001):
    statuses = {r.check_name: r.status for r in warehouse.smoke_check_tables(spark, sf001).collect()}
    assert set(statuses.values()) == {"pass"}
    unpartitioned = new_work_dir(spark, "test-flat")
    read_table(spark, sf001, "financial_facts").write.parquet(unpartitioned)
    assert fact_store.partition_columns(spark, unpartitioned) == []
    counts = {r.table_name: (r.present, r.passed) for r in warehouse.check_row_counts(spark, sf001).collect()}
    assert all(p and ok for p, ok in counts.values())


def test_row_counts_report_missing_and_empty_tables(spark, sf001):
    empty = read_table(spark, sf001, "raw_companyfacts").limit(0)
    report = quality.table_row_counts(spark, {"raw_companyfacts": empty, "dim_company": None}, ["raw_companyfacts"])
    assert {r.table_name: (r.present, r.n_rows, r.passed) for r in report.collect()} == {
        "raw_companyfacts": (True, 0, False),
        "dim_company": (False, 0, False),
    }


def test_type_check_reports_the_declared_type(spark, sf001):
    ok = quality.check_type(warehouse.stage_company_facts(spark, sf001), "value", "double", "stg_companyfacts").first()
    assert (ok.actual, ok.passed) == ("double", True)
    as_text = read_table(spark, sf001, "raw_companyfacts").withColumnRenamed("val", "value")
    bad = quality.check_type(as_text, "value", "double", "raw").first()
    assert (bad.actual, bad.passed) == ("string", False)
    report = {r.expectation: r.unexpected_count for r in quality.validate(as_text.withColumn("period_end_date", F.lit(None))).collect()}
    assert report["type_double"] == as_text.count()


def test_sample_validation_and_preview_take_at_most_n_rows(spark, sf001):
    table = read_table(spark, sf001, "financial_facts")
    n = table.count()
    report = warehouse.sample_validate_facts(spark, sf001).collect()
    assert {r.evaluated for r in report} == {min(1000, n)}
    stats = quality.summarize(warehouse.sample_validate_facts(spark, sf001), "n_failed")
    assert stats["evaluated_expectations"] == 3
    preview = facts.preview_facts(spark, sf001).collect()
    assert len(preview) == min(1000, n)
    full = Counter(tuple(r) for r in table.select("cik", "concept", "period_end_date", "value").collect())
    assert not Counter(tuple(r) for r in preview) - full


def test_audit_fails_for_an_unpartitioned_table(spark, tmp_path):
    path = str(tmp_path / "flat")
    spark.createDataFrame([], FACTS).write.parquet(path)
    with pytest.raises(ValueError):
        fact_store.audit_fact_layout(spark, path)


def test_broken_documents_are_not_valid(spark):
    # Deliberately corrupted documents, made up for this test.
    broken = ['{"a":1}{"b":2}', '{"a":1} x}', '{"a":1}}', "{'a':1}", '{"a":"x\ny"}', '{"a":', "", "[1]", "3", '{"a":1}]', None]
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} \n', "{}"]
    rows = spark.createDataFrame([(b,) for b in broken + good], "body string")
    assert [r[0] for r in rows.select(is_valid_object("body")).collect()] == [False] * len(broken) + [True] * len(good)


def test_gigabytes_round_half_up_from_the_integer(spark):
    rows = spark.createDataFrame([(1_004_999_995,), (1_004_999_999,), (1_005_000_000,), (None,)], "b long")
    assert [r[0] for r in rows.select(half_up_gigabytes("b")).collect()] == [1.0, 1.0, 1.01, None]


def test_a_number_does_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",)], "v string")
    assert [r[0] for r in rows.select(strict_double("v")).collect()] == [1.5, None]


def test_data_tests_count_every_failure(spark):
    """Made-up models with a null date, an orphan, a null id and a repeated company."""
    facts = spark.createDataFrame(
        [
            ("1", "a", None, 1.0, "Q1", "10-Q"),
            ("1", "a", None, 1.0, "H1", "8-K"),
            ("9", "a", dt.date(2024, 3, 31), 1.0, "Q1", "10-Q"),
            ("9", "a", dt.date(2024, 6, 30), 1.0, "H1", "8-K"),
            (None, "a", dt.date(2024, 3, 31), 1.0, "Q1", "10-Q"),
        ],
        "cik string, concept string, period_end_date date, value double, fp string, form string",
    )
    subs = spark.createDataFrame([("x",), (None,)], "accession_no string")
    companies = spark.createDataFrame([("1",), ("1",), (None,), (None,)], "cik string")
    expected = {
        ("stg_companyfacts", "not_null", "period_end_date"): 2,
        ("stg_companyfacts", "not_null", "concept"): 0,
        ("stg_submissions", "not_null", "accession_no"): 1,
        ("int_companyfacts_normalized", "not_null", "period_end_date"): 2,
        ("dim_company", "unique", "cik"): 1,
        ("dim_company", "not_null", "cik"): 2,
        ("fct_financials_quarterly", "not_null", "period_end_date"): 1,
        ("fct_financials_quarterly", "relationships", "cik"): 1,
    }
    for fct in (None, models.quarterly_facts(facts)):
        rows = quality.model_tests(facts, subs, facts, companies, fct).collect()
        assert {(r.relation, r.check_name, r.column_name): r.n_failed for r in rows} == expected
        assert all(r.passed == (r.n_failed == 0) for r in rows)
    empty = quality.model_tests(facts.limit(0), subs.limit(0), facts.limit(0), companies.limit(0)).collect()
    assert len(empty) == len(expected) and all(r.n_failed == 0 and r.passed for r in empty)
