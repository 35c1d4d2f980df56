"""Report jobs over landed documents, raw rows and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import models, reports
from quarterdeck.operators.documents import FACTS_KIND, SUBMISSIONS_KIND
from quarterdeck.plans.warehouse import register_models, staged_facts
from quarterdeck.sources.tables import landed_documents, read_table, register_views

# Filed reports whose period has no facts of the company, asked through the registered names.
FILED_PERIODS_WITHOUT_FACTS = """
SELECT s.cik, s.report_period, count(DISTINCT s.accession_no) AS n_filings, min(s.filed) AS first_filed
FROM stg_submissions s
LEFT ANTI JOIN int_companyfacts_normalized n ON n.cik = s.cik AND n.period_end_date = s.report_period
WHERE s.form IN ('10-Q', '10-K') AND s.report_period IS NOT NULL
GROUP BY s.cik, s.report_period
"""


def document_freshness(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_freshness(
        landed_documents(spark, root, FACTS_KIND), landed_documents(spark, root, SUBMISSIONS_KIND)
    )


def document_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_changes(landed_documents(spark, root, FACTS_KIND))


def fact_value_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_value_history(staged_facts(spark, root))


def income_statements(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_statements(read_table(spark, root, "financial_facts"))


def annual_vs_quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_vs_quarterly_revenue(models.stage_company_facts(read_table(spark, root, "raw_fiscal_years")))


def trailing_revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    return reports.trailing_revenue_as_known(models.stage_company_facts(read_table(spark, root, "raw_fiscal_years")))


def annual_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_revenue_ranking(models.stage_company_facts(read_table(spark, root, "raw_fiscal_years")))


def missing_quarter_runs(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_quarter_runs(read_table(spark, root, "financial_facts"))


def filed_periods_without_facts(spark: SparkSession, root: str) -> DataFrame:
    """Periods for which a company filed a quarterly or annual report but has no facts."""
    register_views(spark, root, ("raw_companyfacts", "raw_submissions"))
    register_models(spark, root)
    return spark.sql(FILED_PERIODS_WITHOUT_FACTS)
