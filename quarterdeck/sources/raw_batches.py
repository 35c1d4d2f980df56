"""Newline-delimited JSON batches, one folder per UTC landing day (YYYYMMDD)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The landing day is the last eight-digit folder of a batch file's path.
DAY_IN_PATH = r".*/([0-9]{8})/"


FILES_PER_DAY = 32


def dealt_by_day(df: DataFrame, day_column: str = "batch_date", files: int = FILES_PER_DAY) -> DataFrame:
    """Deal rows over tasks by day and a spread of row hashes, ahead of a write by day: a day then gives
    at most ``files`` files, however many tasks there are, and a busy day is still shared out."""
    return df.repartition(day_column, F.pmod(F.xxhash64(*df.columns), F.lit(files)))


def day_folder(root: str, day: str, kind: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{day}"
    return f"{base}/{kind}" if kind else base


def write_raw_batch(df: DataFrame, root: str, day: str, kind: str | None = None) -> str:
    """Write one day's rows as UTF-8 NDJSON with nulls spelled out; a rerun replaces the day.

    Only that day's folder is overwritten, so other days are untouched.
    """
    path = day_folder(root, day, kind)
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_raw_batches(
    spark: SparkSession,
    root: str,
    schema: StructType,
    kind: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read every day folder through one wildcard with a declared schema (no inference).

    A malformed line fails the read. ``batch_date`` comes from the folder name.
    """
    pattern = day_folder(root, "[0-9]" * 8, kind)
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(pattern)
    names = list(columns or schema.fieldNames())
    return df.select(
        *names,
        F.regexp_extract(F.col("_metadata.file_path"), DAY_IN_PATH, 1).alias("batch_date"),
    )


def write_raw_batches(df: DataFrame, root: str, kind: str | None = None, day_column: str = "batch_date") -> list[str]:
    """Land many days at once (a backfill into days not landed yet): one Spark job writes
    every day, then each day's folder is moved into place as ``root/YYYYMMDD[/kind]``.

    Moving a folder is a metadata operation, so the data is written exactly once; each day
    gets the completion marker once the whole job has committed. A day that is already
    landed is refused; :func:`write_raw_batch` replaces a single day.
    """
    from uuid import uuid4

    from quarterdeck.sources.storage import child_names, mark_complete, move_new, path_exists, remove_own_folder

    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid4().hex[:12]}"
    dealt_by_day(df, day_column).write.option("ignoreNullFields", False).partitionBy(day_column).json(staging)
    try:
        days = [n.split("=", 1)[1] for n in child_names(spark, staging) if n.startswith(f"{day_column}=")]
        landed = [day for day in days if path_exists(spark, day_folder(root, day, kind))]
        if landed:
            raise FileExistsError(f"days already landed under {root}: {sorted(landed)}")
        moved = []
        for day in days:
            target = day_folder(root, day, kind)
            move_new(spark, f"{staging}/{day_column}={day}", target)
            mark_complete(spark, target)
            moved.append(target)
    finally:
        remove_own_folder(spark, staging)
    return moved
