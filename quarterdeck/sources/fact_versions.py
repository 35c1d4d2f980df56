"""A stored fact table whose partitions are replaced one by one, with an atomic switch.

``<base>/vNNNNNN`` holds the partitions that one write brought, laid out as any fact table, and
``<base>/manifest/vNNNNNN`` says which version holds each partition. A write that replaces a few
partitions leaves the files of all others alone; readers see it once its manifest is complete.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.schemas import FACT_COLUMNS, FACTS
from quarterdeck.sources import fact_store
from quarterdeck.sources.storage import child_names, latest_version_path, next_version_path


def partition_versions(spark: SparkSession, base: str) -> dict[str, str]:
    """Folder name of every partition and the version that holds it; one entry per period end."""
    manifest = latest_version_path(spark, f"{base}/manifest")
    return {r.partition: r.version for r in spark.read.parquet(manifest).collect()} if manifest else {}


def replace_partitions(spark: SparkSession, rows: DataFrame, base: str) -> list[str]:
    """Store ``rows`` as the new content of all partitions that they belong to; returns their names."""
    version = next_version_path(spark, base)
    fact_store.write_fact_table(rows, version)
    written = [n for n in child_names(spark, version) if n.startswith(f"{fact_store.PARTITION_COLUMN}=")]
    if written:
        held = partition_versions(spark, base) | dict.fromkeys(written, version.rsplit("/", 1)[1])
        manifest = spark.createDataFrame(sorted(held.items()), "partition string, version string")
        manifest.coalesce(1).write.parquet(next_version_path(spark, f"{base}/manifest"))
    return written


def read_facts(spark: SparkSession, base: str) -> DataFrame:
    """The current table; filters on the period end still prune partitions."""
    folders = defaultdict(list)
    for partition, version in partition_versions(spark, base).items():
        folders[version].append(f"{base}/{version}/{partition}")
    parts = [
        spark.read.schema(FACTS).option("basePath", f"{base}/{version}").parquet(*paths).select(*FACT_COLUMNS)
        for version, paths in sorted(folders.items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], FACTS).select(*FACT_COLUMNS)
