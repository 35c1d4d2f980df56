"""Input tables, one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "company_tickers", "watchlist", "companyfacts_docs", "submissions_docs",
    "raw_companyfacts", "raw_submissions", "financial_facts", "company_snapshot", "job_log",
    "relanded_docs", "raw_fiscal_years",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def landed_documents(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Every landed document of a kind, 'companyfacts' or 'submissions': file_path, landed_at and
    body of the first landings and of those that landed again."""
    columns = ("file_path", "landed_at", "body")
    again = read_table(spark, root, "relanded_docs").filter(F.col("kind") == kind)
    return read_table(spark, root, f"{kind}_docs").select(*columns).unionByName(again.select(*columns))


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] = INPUT_TABLES) -> list[str]:
    """Expose input tables to Spark SQL as temporary views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
