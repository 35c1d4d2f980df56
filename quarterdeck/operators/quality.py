"""Data-quality checks over whole tables.

Row-returning checks give the offending rows (a test passes when there are none). Report
checks fold many tests into one aggregate per table, so each table is scanned once and only
a handful of counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.columns import is_quarterly


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values occurring more than once (NULL ignored), with their number of occurrences."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null key that no parent row has (exact match)."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def simple_type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def check_type(df: DataFrame, column: str, expected: str, relation: str) -> DataFrame:
    """One row comparing a column's declared type with the expected simple type name."""
    actual = simple_type_name(df, column)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(relation, column, expected, actual, actual == expected)],
        "relation string, column_name string, expected string, actual string, passed boolean",
    )


@dataclass(frozen=True)
class Expectation:
    """One expectation of a validation suite: ``kind`` is 'not_null' or 'type_double'."""

    kind: str
    column: str


FACT_SUITE = (
    Expectation("not_null", "period_end_date"),
    Expectation("not_null", "concept"),
    Expectation("type_double", "value"),
)


def validate(df: DataFrame, suite: Sequence[Expectation] = FACT_SUITE, limit: int | None = None) -> DataFrame:
    """Evaluate a suite over the whole frame (or its first ``limit`` rows) in one aggregate.

    Returns expectation, column_name, element_count, unexpected_count, success. A type
    expectation tests the declared type: no rows fail if it holds, all rows if it does not.
    """
    if limit is not None:
        df = df.limit(limit)
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, exp in enumerate(suite):
        if exp.kind == "not_null":
            aggs.append(F.count_if(F.col(exp.column).isNull()).alias(f"e{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, exp in enumerate(suite):
        if exp.kind == "not_null":
            failed = F.col(f"e{i}")
        elif exp.kind == "type_double":
            ok = simple_type_name(df, exp.column) == "double"
            failed = F.lit(0).cast("bigint") if ok else F.col("element_count")
        else:
            raise ValueError(f"unknown expectation {exp.kind!r}")
        rows.append(
            F.struct(
                F.lit(exp.kind).alias("expectation"),
                F.lit(exp.column).alias("column_name"),
                F.col("element_count").alias("element_count"),
                failed.cast("bigint").alias("unexpected_count"),
            )
        )
    report = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return report.withColumn("success", F.col("unexpected_count") == 0)


def summarize(report: DataFrame, failed_column: str = "unexpected_count") -> dict:
    """Overall outcome and statistics of a validation report (a few rows, collected)."""
    rows = report.collect()
    evaluated = len(rows)
    successful = sum(1 for r in rows if r[failed_column] == 0)
    return {
        "success": successful == evaluated,
        "evaluated_expectations": evaluated,
        "successful_expectations": successful,
        "unsuccessful_expectations": evaluated - successful,
        "success_percent": 100.0 * successful / evaluated if evaluated else 100.0,
    }


class ValidationError(RuntimeError):
    pass


def store_validation(
    report: DataFrame, path: str, fail_on_error: bool = False, failed_column: str = "unexpected_count"
) -> DataFrame:
    """Store a validation report (``path/report``) and its outcome and statistics
    (``path/summary``, one row), and return the stored report. With ``fail_on_error`` a failed
    suite fails the job once both are stored."""
    spark = report.sparkSession
    report.write.parquet(f"{path}/report")
    stored = spark.read.schema(report.schema).parquet(f"{path}/report")
    stats = summarize(stored, failed_column)
    spark.createDataFrame([stats]).coalesce(1).write.parquet(f"{path}/summary")
    if fail_on_error and not stats["success"]:
        raise ValidationError(f"validation failed: {stats}")
    return stored


SAMPLE_COLUMNS = ("cik", "concept", "period_end_date", "value")


def sample_validate(
    df: DataFrame,
    n: int = 1000,
    suite: Sequence[Expectation] = FACT_SUITE,
    columns: Sequence[str] = SAMPLE_COLUMNS,
) -> DataFrame:
    """Validate an unordered sample of up to n rows (the sample is the feature).

    Returns expectation, column_name, evaluated, n_failed, passed.
    """
    sample = df.select(*columns).limit(n)
    report = validate(sample, suite)
    return report.select(
        "expectation",
        "column_name",
        F.col("element_count").alias("evaluated"),
        F.col("unexpected_count").alias("n_failed"),
        F.col("success").alias("passed"),
    )


def model_tests(
    stg_facts: DataFrame,
    stg_submissions: DataFrame,
    normalized: DataFrame,
    dim_company_df: DataFrame,
    fct: DataFrame | None = None,
) -> DataFrame:
    """The warehouse's data tests, one row each: relation, check_name, column_name,
    n_failed, passed.

    ``fct`` is the stored fact table; by default the quarterly facts of ``normalized`` are
    tested in its place. Either way all tests of both relations come from one aggregate per
    company, so facts that still have to be deduplicated are deduplicated once.
    """

    def tests(df: DataFrame, *checks: tuple[str, str, str, Column]) -> DataFrame:
        counts = df.agg(*[failures.alias(f"t{i}") for i, (*_, failures) in enumerate(checks)])
        rows = [
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(check).alias("check_name"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.col(f"t{i}").cast("bigint"), F.lit(0).cast("bigint")).alias("n_failed"),
            )
            for i, (relation, check, column, _) in enumerate(checks)
        ]
        return counts.select(F.inline(F.array(*rows)))

    def nulls(column: str) -> Column:
        return F.count_if(F.col(column).isNull())

    dated = ["cik", "period_end_date"]
    in_fct = is_quarterly() if fct is None else F.lit(False)
    facts = normalized.select(*dated, F.lit(True).alias("in_normalized"), in_fct.alias("in_fct"))
    if fct is not None:
        facts = facts.unionByName(
            fct.select(*dated, F.lit(False).alias("in_normalized"), F.lit(True).alias("in_fct"))
        )
    undated = F.col("period_end_date").isNull()
    companies = dim_company_df.groupBy("cik").agg(F.count(F.lit(1)).alias("n_companies"))
    by_company = (
        facts.groupBy("cik")
        .agg(
            F.count_if(F.col("in_normalized") & undated).alias("undated_normalized"),
            F.count_if(F.col("in_fct") & undated).alias("undated_fct"),
            F.count_if("in_fct").alias("n_fct"),
        )
        .join(companies, "cik", "left")
    )
    orphan = F.col("cik").isNotNull() & F.col("n_companies").isNull()
    parts = [
        tests(
            stg_facts,
            ("stg_companyfacts", "not_null", "period_end_date", nulls("period_end_date")),
            ("stg_companyfacts", "not_null", "concept", nulls("concept")),
        ),
        tests(stg_submissions, ("stg_submissions", "not_null", "accession_no", nulls("accession_no"))),
        tests(
            companies,
            ("dim_company", "unique", "cik", F.count_if(F.col("cik").isNotNull() & (F.col("n_companies") > 1))),
            ("dim_company", "not_null", "cik", F.sum(F.when(F.col("cik").isNull(), F.col("n_companies")))),
        ),
        tests(
            by_company,
            ("int_companyfacts_normalized", "not_null", "period_end_date", F.sum("undated_normalized")),
            ("fct_financials_quarterly", "not_null", "period_end_date", F.sum("undated_fct")),
            ("fct_financials_quarterly", "relationships", "cik", F.sum(F.when(orphan, F.col("n_fct")))),
        ),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("n_failed") == 0)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None], required_rows: Sequence[str]) -> DataFrame:
    """table_name, present, n_rows, passed for each named table (None when missing).

    Tables in ``required_rows`` pass when they hold rows; the others pass when present.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(
                spark.createDataFrame([(name, False, 0)], "table_name string, present boolean, n_rows bigint")
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"), F.col("n_rows").cast("bigint")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    need_rows = F.col("table_name").isin(*required_rows) if required_rows else F.lit(False)
    return out.withColumn("passed", F.when(need_rows, F.col("n_rows") > 0).otherwise(F.col("present")))
