"""Running per-user, per-day count of read jobs and bytes scanned, from a job-log stream.

Every job counts however late it arrives, so there is no watermark: the state holds one
row per (user, day), which grows with users and days, not with jobs. Each micro-batch
writes only the (user, day) rows it changed, with their new totals, into a folder named by
its batch id; a batch replayed after a restart rewrites its own folder. Readers take, per
(user, day), the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.functions.columns import utc_date
from quarterdeck.schemas import JOB_LOG
from quarterdeck.sources.landed_files import trigger_limit
from quarterdeck.sources.storage import child_names

RESULT_SCHEMA = "user_email string, day date, queries bigint, bytes bigint"


def job_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return spark.readStream.schema(JOB_LOG).options(**trigger_limit(files_per_trigger)).parquet(path)


def read_query_cost(spark: SparkSession, output_path: str) -> DataFrame:
    """Current totals: per (user, day), the row written by the latest batch."""
    if not child_names(spark, output_path):
        return spark.createDataFrame([], RESULT_SCHEMA)
    rows = spark.read.parquet(output_path)
    latest = rows.groupBy("user_email", "day").agg(
        F.max_by(F.struct("queries", "bytes"), F.col("batch")).alias("totals")
    )
    return latest.select(
        "user_email",
        "day",
        F.col("totals.queries").cast("bigint").alias("queries"),
        F.col("totals.bytes").cast("bigint").alias("bytes"),
    )
