"""Table maintenance jobs: incremental and full fact loads, and the type-2 company history.

Each run writes to its own folder under the shared checkpoint directory; tables are replaced
by writing a new committed version, never by overwriting what readers are using.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterdeck.operators import maintenance, models
from quarterdeck.plans.warehouse import quarterly_fact_rows
from quarterdeck.schemas import FACT_COLUMNS, HISTORY, HISTORY_COLUMNS
from quarterdeck.sources import fact_store, fact_versions
from quarterdeck.sources.storage import latest_version_path, next_version_path
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir


def eager_mark(existing: DataFrame, floor: dt.date = maintenance.DATE_FLOOR) -> dt.date:
    """The target's high-water mark as a value (one aggregate row reaches the driver)."""
    return existing.agg(F.coalesce(F.max("period_end_date"), F.lit(floor))).first()[0]


def candidate_facts(raw: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Quarterly facts over raw rows; with ``after``, only periods strictly after that date.

    Period end is a key of the deduplication, so the date test may run before it. A valid
    date text after ``after`` starts with a year at least as large, which gives a plain
    text filter the Parquet reader can use to skip row groups.
    """
    if after is not None:
        raw = raw.filter(F.col("period_end_date") >= F.lit(f"{after.year:04d}"))
    staged = models.stage_company_facts(raw)
    if after is not None:
        staged = staged.filter(F.col("period_end_date") > F.lit(after))
    return models.quarterly_facts(models.dedupe_facts(staged))


def append_incremental(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Append candidates dated after the stored table's mark; return the appended rows.

    Every stored row is at or before the old mark and every appended row after it, so the
    appended rows are read back by partition pruning alone.
    """
    mark = eager_mark(fact_store.read_fact_table(spark, table_path))
    fact_store.write_fact_table(candidate_facts(raw, mark), table_path, mode="append")
    return fact_store.read_fact_table(spark, table_path).filter(F.col("period_end_date") > F.lit(mark))


def extend_fact_table(spark: SparkSession, quarterly: DataFrame, table_path: str, mark: dt.date) -> None:
    """Append the quarterly facts dated after ``mark`` that the stored table lacks.

    Given the mark from before its first attempt, a load that stopped part way can run again:
    it adds what is missing and rewrites nothing. Only partitions after the mark are compared.
    """
    stored = fact_store.read_fact_table(spark, table_path).filter(F.col("period_end_date") > F.lit(mark)).alias("s")
    new = quarterly.filter(F.col("period_end_date") > F.lit(mark)).alias("q")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"s.{c}")) for c in maintenance.FACT_KEYS]
    fact_store.write_fact_table(new.join(stored, same, "left_anti"), table_path, mode="append")


def append_incremental_facts(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Incremental load into a fact table that starts as the existing financial_facts."""
    path = table_path or new_work_dir(spark, "fct")
    fact_store.write_fact_table(read_table(spark, root, "financial_facts"), path)
    return append_incremental(spark, read_table(spark, root, "raw_companyfacts"), path)


def upsert_late(spark: SparkSession, raw: DataFrame, base: str) -> list[str]:
    """Bring late periods and restatements of the raw rows into the versioned fact table at ``base``.
    Only partitions with a change are written; returns their names. Running again changes nothing."""
    path = new_work_dir(spark, "late-facts")
    stored = fact_versions.read_facts(spark, base)
    maintenance.late_changes(candidate_facts(raw), stored).write.parquet(path)
    changes = spark.read.schema(fact_store.FACTS).parquet(path).select(*FACT_COLUMNS)
    return fact_versions.replace_partitions(spark, maintenance.merged_partitions(stored, changes), base)


def upsert_late_facts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Merge the raw facts into a table that starts as the existing financial_facts, and return it whole."""
    base = base or new_work_dir(spark, "fct-partitions")
    if not fact_versions.partition_versions(spark, base):
        fact_versions.replace_partitions(spark, read_table(spark, root, "financial_facts"), base)
    upsert_late(spark, read_table(spark, root, "raw_companyfacts"), base)
    return fact_versions.read_facts(spark, base)


def full_refresh(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Rebuild the fact table as a new version; readers switch when its write commits."""
    version = next_version_path(spark, base)
    fact_store.write_fact_table(candidate_facts(raw), version)
    return fact_store.read_fact_table(spark, latest_version_path(spark, base))


def full_refresh_fact_table(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return full_refresh(spark, read_table(spark, root, "raw_companyfacts"), base or new_work_dir(spark, "fct-versions"))


def incremental_missed_rows(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.incremental_missed_rows(quarterly_fact_rows(spark, root), read_table(spark, root, "financial_facts"))


def write_history_version(spark: SparkSession, history: DataFrame, base: str) -> DataFrame:
    """Store a history as the next version of the table and read that version back."""
    version = next_version_path(spark, base)
    history.select(*HISTORY_COLUMNS).write.mode("errorifexists").parquet(version)
    return spark.read.schema(HISTORY).parquet(latest_version_path(spark, base)).select(*HISTORY_COLUMNS)


def snapshot_company_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One snapshot run: the latest filing state applied to the existing history."""
    state = models.company_state(models.stage_submissions(read_table(spark, root, "raw_submissions")))
    updated = maintenance.snapshot_history(read_table(spark, root, "company_snapshot"), maintenance.single_step(state))
    return write_history_version(spark, updated, base or new_work_dir(spark, "history"))


def replay_daily_snapshots(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One snapshot run per landing day, in order, each seeing the filings landed so far.

    The runs are folded into one pass: per company, a running maximum over its days gives
    each day's state, and a window decides which days open a version.
    """
    raw = read_table(spark, root, "raw_submissions")
    staged = models.stage_submissions(raw, keep=("batch_date",))
    updated = maintenance.snapshot_history(
        read_table(spark, root, "company_snapshot"), maintenance.daily_states(staged)
    )
    return write_history_version(spark, updated, base or new_work_dir(spark, "history"))


def replay_daily_incremental(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The daily incremental load replayed over every landing day, from the existing table.

    The days are folded into one computation (see ``maintenance.replay_incremental``); the
    rows it appends are written once, tagged with their day, and added to the fact table.
    Only raw rows whose period text can beat the starting mark are read past the scan.
    """
    raw = read_table(spark, root, "raw_companyfacts")
    path = table_path or new_work_dir(spark, "fct")
    fact_store.write_fact_table(read_table(spark, root, "financial_facts"), path)
    mark = eager_mark(fact_store.read_fact_table(spark, path))
    recent = raw.filter(F.col("period_end_date") >= F.lit(f"{mark.year:04d}"))
    staged = models.stage_company_facts(recent, keep=("batch_date",))
    appended_path = f"{path}-appended"
    maintenance.replay_incremental(staged, mark).write.mode("overwrite").partitionBy("appended_on").parquet(appended_path)
    schema = StructType([*fact_store.FACTS.fields, StructField("appended_on", StringType())])
    appended = spark.read.schema(schema).parquet(appended_path)
    fact_store.write_fact_table(appended.select(*FACT_COLUMNS), path, mode="append")
    return appended.select(*FACT_COLUMNS, "appended_on")
