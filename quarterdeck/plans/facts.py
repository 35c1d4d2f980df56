"""KPI and lookup jobs over the quarterly facts and the stored fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import analytics, maintenance
from quarterdeck.plans.warehouse import quarterly_fact_rows, staged_facts
from quarterdeck.sources.tables import read_table

SINCE = dt.date(2020, 1, 1)
LOOKUP_CIK = "0089990001"
LOOKUP_CONCEPT = "us-gaap:Revenues"
PREVIEW_ROWS = 1000


def revenue_facts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_facts(quarterly_fact_rows(spark, root))


def ttm_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ttm_revenue(revenue_facts(spark, root))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_growth(quarterly_fact_rows(spark, root))


def filing_lag_by_company(spark: SparkSession, root: str) -> DataFrame:
    return analytics.filing_lag_by_company(quarterly_fact_rows(spark, root))


def concept_unit_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.concept_unit_mix(staged_facts(spark, root))


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    return analytics.restatement_impact(staged_facts(spark, root))


def company_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.company_name_changes(read_table(spark, root, "company_snapshot"))


def latest_ttm_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_ttm_revenue(ttm_revenue(spark, root))


def lookup_facts(
    spark: SparkSession, root: str, cik: str = LOOKUP_CIK, concept: str = LOOKUP_CONCEPT, since: dt.date = SINCE
) -> DataFrame:
    return analytics.lookup_facts(read_table(spark, root, "financial_facts"), cik, concept, since)


def count_facts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.count_facts(read_table(spark, root, "financial_facts"))


def count_recent_facts(spark: SparkSession, root: str, since: dt.date = SINCE) -> DataFrame:
    return analytics.count_recent_facts(read_table(spark, root, "financial_facts"), since)


def preview_facts(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return analytics.preview(
        read_table(spark, root, "financial_facts"), n, ("cik", "concept", "period_end_date", "value")
    )


def company_fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.company_fact_coverage(read_table(spark, root, "financial_facts"))


def facts_with_company_version(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.facts_with_company_version(
        read_table(spark, root, "financial_facts"), read_table(spark, root, "company_snapshot")
    )
