"""Physical plans: everything runs in the JVM (no Python evaluation), filters reach the scan,
and deduplication thins rows before its shuffle."""

from __future__ import annotations

import re

import pytest

from quarterdeck.plans import facts, ingest, maintenance, raw, warehouse


def _plan(df) -> str:
    """The formatted plan text that ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dedupe_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(warehouse.dedupe_facts(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedupe_sorts_no_rows_where_they_are_stored(spark, sf001):
    """A task that sorted its part of the stored table would need memory for all rows in it."""
    operators = re.findall(r"^\(\d+\) (\w+)", _plan(warehouse.dedupe_facts(spark, sf001)), re.MULTILINE)
    assert operators[0] == "Scan" and operators.index("Exchange") < operators.index("Sort")


def test_flattening_parses_no_document_inside_a_filter(spark, sf001):
    """A filter there would parse each document again, or once for every fact in it."""
    conditions = [line for line in _plan(ingest.flatten_company_facts(spark, sf001)).splitlines() if line.startswith("Condition")]
    assert conditions and not any("from_json" in c for c in conditions)


def test_revenue_filter_reaches_the_raw_scan(spark, sf001):
    plan = _plan(facts.ttm_revenue(spark, sf001))
    assert "PushedFilters: [In(concept, [us-gaap:Revenues,us-gaap:SalesRevenueNet])]" in plan


def test_day_range_reaches_the_raw_scan(spark, sf001):
    plan = _plan(raw.union_batches(spark, sf001))
    assert "GreaterThanOrEqual(batch_date,20261201)" in plan and "LessThanOrEqual(batch_date,20261215)" in plan


def test_data_tests_deduplicate_the_facts_once(spark, sf001):
    plan = _plan(warehouse.run_model_tests(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)) == 1


def test_duplicate_rows_shuffle_digests_only(spark, sf001):
    plan = _plan(raw.raw_duplicate_rows(spark, sf001))
    exchanges = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchanges and not any("concept" in columns for columns in exchanges)
