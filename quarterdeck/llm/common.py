"""Shared steps of the corpus operators: stored intermediate tables and spread running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterdeck.sources.workspace import new_work_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Cuts the lineage with files that outlive any executor, and fixes values such as generated
    row numbers that a recomputation could change.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the documents table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns)


def hashed_share(wanted: int, rows: int, *columns: str) -> Column:
    """True for ``wanted`` of ``rows`` distinct rows or a few more, chosen by a hash, so that a bounded
    sample is cut where the rows lie. Equal rows are chosen together."""
    share = min(1.0, (wanted + 5 * wanted**0.5) / max(1, rows))
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) < int(share * (1 << 40))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def running_start(
    rows: DataFrame, group: str, order: list[str], value: str, buckets: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that precede a row within its group.

    Rows of a group are ordered by a hash of the ``order`` columns, then by those columns.
    A group is cut into ``buckets`` hash ranges, so a group that holds most rows is summed by
    many tasks: each bucket is summed apart and shifted by the totals of the buckets before it.
    Rows equal in all ``order`` columns take the places of their tie in any order.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), buckets))
    totals = keyed.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        F.col(group).alias("_g"), F.col("_bucket").alias("_b"), "_total"
    ).select("_g", "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    inside = (
        Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(shifts, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(name, F.col("_shift") + F.col("_inside"))
        .drop("_bucket", "_inside", "_g", "_b", "_shift")
    )
