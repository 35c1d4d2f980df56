"""The stored quarterly fact table: partitioned by period end, sorted by company and concept.

Range partitioning on (period_end_date, cik, concept) spreads a busy quarter-end date over
several tasks instead of one, and sorting within each task makes every file ordered by
(cik, concept), so Parquet min/max statistics skip row groups for company lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterdeck.schemas import FACT_COLUMNS, FACTS
from quarterdeck.sources.storage import child_names

PARTITION_COLUMN = "period_end_date"
CLUSTER_COLUMNS = ("cik", "concept")
MAX_RECORDS_PER_FILE = 5_000_000


def layout_facts(
    df: DataFrame, partition_by: str = PARTITION_COLUMN, cluster_by: tuple[str, ...] = CLUSTER_COLUMNS
) -> DataFrame:
    keys = (partition_by, *cluster_by)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_fact_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str = PARTITION_COLUMN,
    cluster_by: tuple[str, ...] = CLUSTER_COLUMNS,
) -> str:
    """Write facts partitioned by ``partition_by`` with files sorted by ``cluster_by``.

    By default the target must not exist; pass ``mode="append"`` for incremental loads or
    ``mode="overwrite"`` to rebuild a table in place.
    """
    (
        layout_facts(df.select(*FACT_COLUMNS), partition_by, cluster_by)
        .write.mode(mode)
        .partitionBy(partition_by)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(path)
    )
    return path


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table back with its declared types and column order."""
    return spark.read.schema(FACTS).parquet(path).select(*FACT_COLUMNS)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition columns of a stored table, from its folder names."""
    return sorted({n.split("=", 1)[0] for n in child_names(spark, path) if "=" in n})


def audit_fact_layout(
    spark: SparkSession,
    path: str,
    partition_by: str = PARTITION_COLUMN,
    cluster_by: tuple[str, ...] = CLUSTER_COLUMNS,
) -> DataFrame:
    """One row per stored partition: its rows and the rows out of (cik, concept) order.

    A row is out of order when an earlier row of the same file has a greater (cik, concept)
    pair. The running maximum is a window per file, so the work is bounded by file size.
    A table that is not partitioned by ``partition_by`` fails the audit with a ValueError.
    """
    if partition_by not in partition_columns(spark, path):
        raise ValueError(f"{path} is not partitioned by {partition_by}")
    stored = spark.read.schema(FACTS).parquet(path).select(
        partition_by,
        F.struct(*cluster_by).alias("cluster_key"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    earlier = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    flagged = stored.withColumn(
        "unsorted", F.coalesce(F.max("cluster_key").over(earlier) > F.col("cluster_key"), F.lit(False))
    )
    return flagged.groupBy(partition_by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("unsorted").alias("n_unsorted")
    )
