"""Jobs over landed raw batches: slicing, landing, loading and measuring duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterdeck.operators import analytics, models, reports
from quarterdeck.schemas import RAW_FACT_COLUMNS, RAW_FACTS, RAW_SUBMISSION_COLUMNS, RAW_SUBMISSIONS
from quarterdeck.sources.raw_batches import dealt_by_day, read_raw_batches, write_raw_batch
from quarterdeck.sources.storage import latest_version_path, mark_complete, next_version_path, path_exists
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir

FIRST_DAY = "20261201"
LAST_DAY = "20261215"
BATCH_DAY = "20261215"


def union_batches(spark: SparkSession, root: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Every raw row landed between two days (inclusive), duplicates kept; the day range
    reaches the Parquet reader as a pushed filter."""
    raw = read_table(spark, root, "raw_companyfacts")
    return raw.filter((F.col("batch_date") >= F.lit(first)) & (F.col("batch_date") <= F.lit(last)))


def write_raw_batch_day(spark: SparkSession, root: str, day: str = BATCH_DAY, landing: str | None = None) -> DataFrame:
    """Land one day's raw fact rows as NDJSON under its day folder and read the folder back."""
    target = landing or new_work_dir(spark, "landing")
    rows = read_table(spark, root, "raw_companyfacts").filter(F.col("batch_date") == F.lit(day))
    path = write_raw_batch(rows.select(*RAW_FACT_COLUMNS), target, day)
    return spark.read.schema(RAW_FACTS).option("mode", "FAILFAST").json(path)


def append_raw(df: DataFrame, table_path: str, partition_by: str | None = None) -> None:
    """Append rows to a raw table, optionally partitioned by a column; nothing already
    there is touched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table_path)


def append_raw_daily(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The raw table after the warehouse's daily loads, each of which appends every batch
    landed so far (the wildcard load's behaviour).

    A row of day d is appended once by every load on a day >= d. Instead of re-reading the
    growing input once per day, each row is repeated that many times in one append: the
    count comes from a table with one row per landing day, joined on the row's own day.
    The output grows with days x rows by design.
    """
    raw = read_table(spark, root, "raw_companyfacts")
    path = table_path or new_work_dir(spark, "raw-table")
    later_loads = Window.orderBy(F.col("batch_date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = raw.select("batch_date").distinct().select("batch_date", F.count(F.lit(1)).over(later_loads).alias("loads"))
    repeated = raw.join(loads, "batch_date").select(*raw.columns, F.explode(F.array_repeat(F.lit(0), F.col("loads").cast("int"))).alias("_copy"))
    append_raw(repeated.drop("_copy"), path)
    return spark.read.schema(raw.schema).parquet(path)


def load_raw_tables(spark: SparkSession, landing: str, tables_root: str) -> dict[str, str]:
    """Load every landed NDJSON batch of both kinds into raw tables partitioned by day.

    Declared schemas, no inference; a malformed line fails the load. Loading replaces the
    days it reads (dynamic partition overwrite), so reloading a day never doubles it.
    """
    paths = {
        "raw_companyfacts": f"{tables_root.rstrip('/')}/raw_companyfacts",
        "raw_submissions": f"{tables_root.rstrip('/')}/raw_submissions",
    }
    facts = read_raw_batches(spark, landing, RAW_FACTS, "companyfacts", RAW_FACT_COLUMNS)
    subs = read_raw_batches(spark, landing, RAW_SUBMISSIONS, "submissions", RAW_SUBMISSION_COLUMNS)
    for name, df in (("raw_companyfacts", facts), ("raw_submissions", subs)):
        (
            dealt_by_day(df).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_date")
            .parquet(paths[name])
        )
    return paths


def load_day(spark: SparkSession, landing: str, tables_root: str, run_day: dt.date) -> dict[str, str]:
    """Load one landed day into the raw tables, replacing that day's partition only.

    A day is loaded only once both of its batches committed (Spark's _SUCCESS marker), so
    a landing stopped part way is never loaded; reloading a day replaces it.
    """
    day = run_day.strftime("%Y%m%d")
    for kind in ("companyfacts", "submissions"):
        if not path_exists(spark, f"{landing}/{day}/{kind}/_SUCCESS"):
            raise FileNotFoundError(f"the {kind} batch of {day} has not finished landing")
    paths = {
        "raw_companyfacts": f"{tables_root.rstrip('/')}/raw_companyfacts",
        "raw_submissions": f"{tables_root.rstrip('/')}/raw_submissions",
    }
    facts = spark.read.schema(RAW_FACTS).option("mode", "FAILFAST").json(f"{landing}/{day}/companyfacts")
    subs = spark.read.schema(RAW_SUBMISSIONS).option("mode", "FAILFAST").json(f"{landing}/{day}/submissions")
    for name, df in (("raw_companyfacts", facts), ("raw_submissions", subs)):
        # The day's folder is replaced as a whole, so a batch without rows clears it too.
        df.write.mode("overwrite").parquet(f"{paths[name]}/batch_date={day}")
    return paths


def read_raw_table(spark: SparkSession, path: str, schema=RAW_FACTS, columns=RAW_FACT_COLUMNS) -> DataFrame:
    """A raw table stored by day, with batch_date as text."""
    full = StructType([*schema.fields, StructField("batch_date", StringType())])
    return spark.read.schema(full).parquet(path).select(*columns, "batch_date")


def store_raw_version(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> str:
    """Write raw tables, by landing day, as a new version; it counts once all are complete."""
    version = next_version_path(spark, base)
    for name, rows in tables.items():
        dealt_by_day(rows).write.partitionBy("batch_date").parquet(f"{version}/{name}")
    mark_complete(spark, version)
    return version


def compact_raw_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Store both raw tables without the copies that daily reloads pile up, each row under the day it
    first landed, and return the facts. Readers keep the old version until the new one is complete."""
    base = base or new_work_dir(spark, "raw-compacted")
    names = ("raw_companyfacts", "raw_submissions")
    store_raw_version(spark, {n: models.first_landings(read_table(spark, root, n)) for n in names}, base)
    return read_raw_table(spark, f"{latest_version_path(spark, base)}/raw_companyfacts")


def daily_fact_changes(spark: SparkSession, root: str) -> DataFrame:
    staged = models.stage_company_facts(read_table(spark, root, "raw_companyfacts"), keep=("batch_date",))
    return reports.daily_fact_changes(staged)


def raw_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.raw_duplicate_rows(read_table(spark, root, "raw_companyfacts"))


def approx_distinct_filings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_filings(read_table(spark, root, "raw_companyfacts"))
