"""Continuous load of landed raw fact rows into a typed staging table.

The Parquet file sink records every committed batch in its own log, so a restart resumes
from the checkpoint and never writes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from quarterdeck.operators.models import stage_company_facts
from quarterdeck.schemas import RAW_FACTS
from quarterdeck.sources.landed_files import trigger_limit

RAW_FACTS_BY_DAY = StructType([*RAW_FACTS.fields, StructField("batch_date", StringType())])


def raw_fact_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw fact rows (with batch_date) landed as Parquet files."""
    return spark.readStream.schema(RAW_FACTS_BY_DAY).options(**trigger_limit(files_per_trigger)).parquet(path)


def start_raw_load(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stage every arriving row (nothing dropped) and append it, with its day, to the table."""
    typed = stage_company_facts(raw, keep=("batch_date",))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def read_staged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The staging table as committed by the sink (uncommitted files are ignored)."""
    return spark.read.parquet(table_path)
