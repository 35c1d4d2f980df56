"""Rebuild the whole warehouse from every document that ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.functions.columns import strict_double, utc_date
from quarterdeck.operators import concepts, directory, documents, flatten
from quarterdeck.plans import raw, warehouse
from quarterdeck.schemas import RAW_SUBMISSION_COLUMNS, RAW_SUBMISSIONS
from quarterdeck.sources.raw_batches import write_raw_batches
from quarterdeck.sources.storage import mark_complete, next_version_path
from quarterdeck.sources.tables import landed_documents, read_table
from quarterdeck.sources.workspace import new_work_dir


def rebuild_from_landings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay all landing days at once, for when the raw tables are lost or were loaded wrongly.

    Of each day every requested company gives its newest valid document of either kind. The batches
    of all days land under ``landing``, are loaded into new ``raw`` tables, and the models are built
    and tested from these under ``marts``; unusable documents are copied to ``quarantine``. All of it
    is one version under ``target``, complete once everything is. Returns the new raw facts with
    ``val`` as a number. Existing raw and fact tables are not read.
    """
    base = next_version_path(spark, target or new_work_dir(spark, "rebuild"))
    resolved = directory.resolve_watchlist(
        read_table(spark, root, "watchlist"), directory.ticker_directory(read_table(spark, root, "company_tickers"))
    )
    companies = directory.requested_companies(resolved)
    docs = {kind: landed_documents(spark, root, kind) for kind in (documents.FACTS_KIND, documents.SUBMISSIONS_KIND)}
    found = documents.read_landed_documents(*docs.values())
    found.withColumn("batch_date", F.date_format(utc_date("landed_at"), "yyyyMMdd")).write.parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    documents.copy_to_quarantine(docs[documents.FACTS_KIND].unionByName(docs[documents.SUBMISSIONS_KIND]), checked, f"{base}/quarantine")

    day = ("batch_date",)
    wanted = checked.join(companies.select("cik").distinct(), "cik", "left_semi")
    chosen = {kind: documents.newest_valid(d, wanted.filter(F.col("kind") == kind), day) for kind, d in docs.items()}
    catalog = flatten.with_chosen_facts(concepts.choose_concepts(chosen[documents.FACTS_KIND], keep_bodies=True))
    facts = flatten.fact_rows(flatten.observations(catalog, day), companies, day)
    filings = flatten.filing_rows(chosen[documents.SUBMISSIONS_KIND], companies, per=day)
    write_raw_batches(facts, f"{base}/landing", documents.FACTS_KIND)
    write_raw_batches(filings, f"{base}/landing", documents.SUBMISSIONS_KIND)

    paths = raw.load_raw_tables(spark, f"{base}/landing", f"{base}/raw")
    new_facts = raw.read_raw_table(spark, paths["raw_companyfacts"])
    new_filings = raw.read_raw_table(spark, paths["raw_submissions"], RAW_SUBMISSIONS, RAW_SUBMISSION_COLUMNS)
    warehouse.build_marts_from(new_facts, new_filings, f"{base}/marts")
    mark_complete(spark, base)
    return new_facts.withColumn("val", strict_double("val"))
