"""Warehouse build and checks over the raw tables: staging, normalized facts, the quarterly
fact table, dimensions, data tests, validation and layout audits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import analytics, models, quality
from quarterdeck.schemas import FACT_COLUMNS, FACTS
from quarterdeck.sources import fact_store
from quarterdeck.sources.storage import path_exists
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir

MART_NAMES = ("dim_company", "dim_concept", "fct_financials_quarterly")


def staged_facts(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_company_facts(read_table(spark, root, "raw_companyfacts"))


def staged_submissions(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_submissions(read_table(spark, root, "raw_submissions"))


def normalized_facts(spark: SparkSession, root: str) -> DataFrame:
    return models.dedupe_facts(staged_facts(spark, root))


def quarterly_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return models.quarterly_facts(normalized_facts(spark, root))


def register_models(spark: SparkSession, root: str) -> list[str]:
    """Expose the warehouse models to Spark SQL as lazy temporary views, as a SQL user
    expects them: staging, normalized facts, quarterly facts and both dimensions."""
    stg = staged_facts(spark, root)
    subs = staged_submissions(spark, root)
    normalized = models.dedupe_facts(stg)
    views = {
        "stg_companyfacts": stg,
        "stg_submissions": subs,
        "int_companyfacts_normalized": normalized,
        "fct_financials_quarterly": models.quarterly_facts(normalized),
        "dim_company": models.dim_company(subs),
        "dim_concept": models.dim_concept(stg),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def stage_company_facts(spark: SparkSession, root: str) -> DataFrame:
    return staged_facts(spark, root)


def stage_submissions(spark: SparkSession, root: str) -> DataFrame:
    return staged_submissions(spark, root)


def quarantine_bad_raw_rows(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write raw rows whose dates or value cannot be typed to a quarantine table and return
    it; staging itself keeps every row."""
    path = quarantine_path or new_work_dir(spark, "raw-quarantine")
    models.raw_row_problems(read_table(spark, root, "raw_companyfacts")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_facts(spark: SparkSession, root: str) -> DataFrame:
    return normalized_facts(spark, root)


def quarterly_facts(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_fact_rows(spark, root)


def dropped_amended_periods(spark: SparkSession, root: str) -> DataFrame:
    return models.dropped_amended_periods(staged_facts(spark, root))


def restated_facts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.restated_facts(staged_facts(spark, root))


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_company(staged_submissions(spark, root))


def dim_concept(spark: SparkSession, root: str) -> DataFrame:
    """Deduplication keeps one row of every (cik, concept, date) group, so the concepts of
    the normalized facts are exactly those of the staged rows: no window is needed."""
    return models.dim_concept(staged_facts(spark, root))


def company_state(spark: SparkSession, root: str) -> DataFrame:
    return models.company_state(staged_submissions(spark, root))


def label_concepts(spark: SparkSession, root: str) -> DataFrame:
    facts = read_table(spark, root, "financial_facts")
    return models.label_concepts(facts).select("cik", "concept", "period_end_date", "concept_label")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(staged_facts(spark, root), "period_end_date")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(dim_company(spark, root), "cik")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    orphans = quality.check_relationship(quarterly_fact_rows(spark, root), "cik", dim_company(spark, root), "cik")
    return orphans.select("cik", "concept", "period_end_date")


def check_type(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_type(staged_facts(spark, root), "value", "double", "stg_companyfacts")


def validate_fact_table(
    spark: SparkSession, root: str, fail_on_error: bool = False, path: str | None = None
) -> DataFrame:
    """Validate every row of the quarterly facts with the suite's three expectations.

    The report and its overall outcome are stored under ``path``; with ``fail_on_error`` a
    failed suite then raises :class:`quality.ValidationError`."""
    return quality.store_validation(
        quality.validate(quarterly_fact_rows(spark, root)), path or new_work_dir(spark, "validation"), fail_on_error
    )


def sample_validate_facts(spark: SparkSession, root: str) -> DataFrame:
    report = quality.sample_validate(read_table(spark, root, "financial_facts"))
    return quality.store_validation(report, new_work_dir(spark, "validation"), failed_column="n_failed")


def run_model_tests(spark: SparkSession, root: str) -> DataFrame:
    stg = staged_facts(spark, root)
    subs = staged_submissions(spark, root)
    return quality.model_tests(stg, subs, models.dedupe_facts(stg), models.dim_company(subs))


def write_fact_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the fact table partitioned by period end and sorted by (cik, concept); read back."""
    target = path or new_work_dir(spark, "fct")
    fact_store.write_fact_table(read_table(spark, root, "financial_facts"), target)
    return fact_store.read_fact_table(spark, target)


def audit_fact_layout(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store financial_facts with the fact-table layout, then audit the stored files."""
    target = path or new_work_dir(spark, "fct")
    fact_store.write_fact_table(read_table(spark, root, "financial_facts"), target)
    return fact_store.audit_fact_layout(spark, target)


def build_marts(spark: SparkSession, root: str, target: str, run_tests: bool = True) -> dict[str, str]:
    """Build and store the models from the raw tables under ``root``; see :func:`build_marts_from`."""
    return build_marts_from(
        read_table(spark, root, "raw_companyfacts"), read_table(spark, root, "raw_submissions"), target, run_tests
    )


def build_marts_from(
    raw_facts: DataFrame,
    raw_submissions: DataFrame,
    target: str,
    run_tests: bool = True,
    store_facts: Callable[[DataFrame], str] | None = None,
) -> dict[str, str]:
    """Build and store the models under ``target``: the normalized facts (deduplicated once
    and kept, since every later model and test reads them), the partitioned and sorted fact
    table, and both dimensions; then run the data tests over the stored tables.

    ``store_facts`` may store the quarterly facts elsewhere, for example by extending an
    existing table; it returns that table's path."""
    spark = raw_facts.sparkSession
    stg = models.stage_company_facts(raw_facts)
    subs = models.stage_submissions(raw_submissions)
    base = target.rstrip("/")
    paths = {name: f"{base}/{name}" for name in (*MART_NAMES, "int_companyfacts_normalized")}
    models.dedupe_facts(stg).write.mode("overwrite").parquet(paths["int_companyfacts_normalized"])
    normalized = read_normalized(spark, paths["int_companyfacts_normalized"])
    quarterly = models.quarterly_facts(normalized)
    if store_facts:
        paths["fct_financials_quarterly"] = store_facts(quarterly)
    else:
        fact_store.write_fact_table(quarterly, paths["fct_financials_quarterly"], mode="overwrite")
    models.dim_company(subs).write.mode("overwrite").parquet(paths["dim_company"])
    models.dim_concept(normalized).write.mode("overwrite").parquet(paths["dim_concept"])
    if run_tests:
        tests = quality.model_tests(
            stg,
            subs,
            normalized,
            spark.read.parquet(paths["dim_company"]),
            fact_store.read_fact_table(spark, paths["fct_financials_quarterly"]),
        )
        paths["_model_tests"] = f"{base}/_model_tests"
        tests.write.mode("overwrite").parquet(paths["_model_tests"])
    return paths


def read_normalized(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTS).parquet(path).select(*FACT_COLUMNS)


def build_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build every relation, store the models, run the data tests; one row count per relation.

    Staging drops no row, so its counts are the raw tables' counts; every other count is
    read from the stored table.
    """
    out = target or new_work_dir(spark, "warehouse")
    paths = build_marts(spark, root, out)
    counted = {
        "stg_companyfacts": read_table(spark, root, "raw_companyfacts"),
        "stg_submissions": read_table(spark, root, "raw_submissions"),
        "int_companyfacts_normalized": read_normalized(spark, paths["int_companyfacts_normalized"]),
        "dim_company": spark.read.parquet(paths["dim_company"]),
        "dim_concept": spark.read.parquet(paths["dim_concept"]),
        "fct_financials_quarterly": fact_store.read_fact_table(spark, paths["fct_financials_quarterly"]),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("relation"), "n_rows")
        for name, df in counted.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _stored_marts(spark: SparkSession, root: str, target: str | None) -> tuple[str, dict[str, str]]:
    out = target or new_work_dir(spark, "warehouse")
    return out, build_marts(spark, root, out, run_tests=False)


def check_row_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """After a build: both raw tables hold rows and the three marts exist."""
    _, paths = _stored_marts(spark, root, target)
    tables: dict[str, DataFrame | None] = {
        "raw_companyfacts": read_table(spark, root, "raw_companyfacts"),
        "raw_submissions": read_table(spark, root, "raw_submissions"),
    }
    for name in MART_NAMES:
        tables[name] = spark.read.parquet(paths[name]) if path_exists(spark, paths[name]) else None
    return quality.table_row_counts(spark, tables, ["raw_companyfacts", "raw_submissions"])


def smoke_check_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Smoke-check a build: raw rows, marts present, fact table partitioned and clustered."""
    _, paths = _stored_marts(spark, root, target)
    fct = paths["fct_financials_quarterly"]
    counts = {
        r["table_name"]: r
        for r in quality.table_row_counts(
            spark,
            {
                "raw_companyfacts": read_table(spark, root, "raw_companyfacts"),
                "raw_submissions": read_table(spark, root, "raw_submissions"),
            },
            ["raw_companyfacts", "raw_submissions"],
        ).collect()
    }
    parts = fact_store.partition_columns(spark, fct) if path_exists(spark, fct) else []
    unsorted = None
    if parts == [fact_store.PARTITION_COLUMN]:
        unsorted = fact_store.audit_fact_layout(spark, fct).agg(F.sum("n_unsorted")).first()[0] or 0
    checks = [
        ("raw_companyfacts_rows", "pass" if counts["raw_companyfacts"]["passed"] else "fail"),
        ("raw_submissions_rows", "pass" if counts["raw_submissions"]["passed"] else "fail"),
        ("dim_company_exists", "pass" if path_exists(spark, paths["dim_company"]) else "fail"),
        ("dim_concept_exists", "pass" if path_exists(spark, paths["dim_concept"]) else "fail"),
        ("fct_exists", "pass" if path_exists(spark, fct) else "fail"),
        ("fct_partitioned", "pass" if parts else "fail"),
        ("fct_partition_field", "pass" if parts == [fact_store.PARTITION_COLUMN] else "warn"),
        ("fct_sorted", "pass" if unsorted == 0 else "warn"),
    ]
    return spark.createDataFrame(checks, "check_name string, status string")

