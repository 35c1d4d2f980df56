"""Declared schemas of the input documents, landed batches and built tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def flat_schema(ddl: str) -> StructType:
    """A StructType from 'name type, name type, ...' with simple types only (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[type_name], True))
    return StructType(fields)


# Landed company-facts document, first level: the namespaces keep their text so that
# their order survives and a namespace that is not an object fails alone.
DOCUMENT_TOP = "map<string,string>"
NAMESPACE_FACTS = "map<string,string>"
# One fact's body: every unit's list of observations, all fields read as text.
FACT_UNITS = (
    "struct<units:map<string,array<struct<end:string,val:string,accn:string,"
    "fy:string,fp:string,form:string,filed:string>>>>"
)
# Landed submissions document: the company name and the parallel arrays of recent filings.
SUBMISSIONS_DOCUMENT = (
    "struct<companyName:string,filings:struct<recent:struct<accessionNumber:array<string>,"
    "form:array<string>,filingDate:array<string>,reportDate:array<string>>>>"
)

RAW_FACT_COLUMNS = (
    "cik", "ticker", "concept", "unit", "period_end_date", "val",
    "accn", "fy", "fp", "form", "filed",
)
RAW_FACTS = flat_schema(
    "cik string, ticker string, concept string, unit string, period_end_date string, "
    "val string, accn string, fy bigint, fp string, form string, filed string"
)
RAW_SUBMISSION_COLUMNS = (
    "cik", "ticker", "company_name", "accession_no", "form", "filed", "report_period",
)
RAW_SUBMISSIONS = flat_schema(
    "cik string, ticker string, company_name string, accession_no string, form string, "
    "filed string, report_period string"
)
STAGED_FACT_COLUMNS = (
    "cik", "ticker", "concept", "unit", "period_end_date", "value",
    "accn", "fy", "fp", "form", "filed",
)
FACT_COLUMNS = (
    "cik", "ticker", "concept", "unit", "period_end_date", "value",
    "accn", "filed", "fy", "fp", "form",
)
FACTS = flat_schema(
    "cik string, ticker string, concept string, unit string, period_end_date date, "
    "value double, accn string, filed date, fy bigint, fp string, form string"
)
HISTORY_COLUMNS = (
    "cik", "company_name", "filed", "scd_id", "updated_at", "valid_from", "valid_to",
)
HISTORY = flat_schema(
    "cik string, company_name string, filed date, scd_id string, updated_at date, "
    "valid_from date, valid_to date"
)
JOB_LOG = flat_schema(
    "job_id string, user_email string, creation_time timestamp, statement_type string, "
    "total_bytes_processed bigint"
)
LANDED_DOCUMENT = flat_schema("file_path string, landed_at timestamp, body string")
