"""Landed filing documents as files: one JSON file per company (``.../CIK<digits>.json``).

Each file is read whole as one row, in parallel across files; the landing time is the
file's modification time. The same rows come from :func:`read_landed_json` in batch and
from :func:`landed_json_stream` as new files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_documents(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_json(spark: SparkSession, pattern: str) -> DataFrame:
    """file_path, landed_at, body for every file matching ``pattern`` (a path or glob)."""
    return _as_documents(spark.read.option("wholetext", True).text(pattern))


def trigger_limit(files_per_trigger: int | None) -> dict[str, int]:
    """Reader option for the most files of one micro-batch; without a number there is no limit."""
    return {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}


def landed_json_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream over a landing folder, oldest files first."""
    stream = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .options(**trigger_limit(files_per_trigger))
        .load(path)
    )
    return _as_documents(stream)
