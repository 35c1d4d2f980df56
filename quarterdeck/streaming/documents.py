"""Streaming ingest of landed company-facts documents into raw fact rows.

Each micro-batch is flattened with the same operators as the batch ingest and written to a
folder named by its batch id, together with the document each company's rows came from. A
batch that is replayed after a restart overwrites its own folder, so nothing is written
twice; progress lives in the checkpoint folder. A company's document is landed again
whenever it changes, so readers keep, per company, only the rows of its newest valid
document, exactly as the batch ingest would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterdeck.operators import documents, flatten
from quarterdeck.schemas import LANDED_DOCUMENT, RAW_FACTS
from quarterdeck.sources.landed_files import trigger_limit
from quarterdeck.sources.storage import child_names

DOCUMENT_LOG = "documents"
ROW_LOG = "rows"


def landed_document_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed documents (file_path, landed_at, body) stored as Parquet files."""
    return (
        spark.readStream.schema(LANDED_DOCUMENT)
        .options(**trigger_limit(files_per_trigger))
        .parquet(path)
    )


def start_document_ingest(
    docs: DataFrame,
    companies: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Flatten each micro-batch of documents for the requested (ticker, cik) companies.

    Invalid documents are copied to ``quarantine_path`` and yield no rows.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = documents.tag_documents(batch, documents.FACTS_KIND)
        documents.quarantine_documents(tagged, f"{quarantine_path}/batch={batch_id:09d}")
        chosen = documents.latest_valid_documents(batch, companies).select("cik", "file_path", "landed_at")
        rows = flatten.flatten_company_facts(batch, companies).join(chosen, "cik")
        rows.write.mode("overwrite").parquet(f"{output_path}/{ROW_LOG}/batch={batch_id:09d}")
        # The log comes last: a document it names always has its rows.
        chosen.write.mode("overwrite").parquet(f"{output_path}/{DOCUMENT_LOG}/batch={batch_id:09d}")

    writer = docs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The raw fact rows of each company's newest valid document streamed so far.

    The document log has one row per company and batch, so choosing the newest document
    is a small aggregate; the rows are then kept by a semi join on (cik, file_path, landed_at).
    """
    if not child_names(spark, f"{output_path}/{DOCUMENT_LOG}"):
        return spark.createDataFrame([], RAW_FACTS)
    log = spark.read.parquet(f"{output_path}/{DOCUMENT_LOG}")
    newest = log.groupBy("cik").agg(F.max(F.struct("landed_at", "file_path")).alias("newest")).select(
        "cik", "newest.file_path", "newest.landed_at"
    )
    if not child_names(spark, f"{output_path}/{ROW_LOG}"):
        return spark.createDataFrame([], RAW_FACTS)
    rows = spark.read.parquet(f"{output_path}/{ROW_LOG}")
    return rows.join(newest, ["cik", "file_path", "landed_at"], "left_semi").select(*RAW_FACTS.fieldNames())
