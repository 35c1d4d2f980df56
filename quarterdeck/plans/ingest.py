"""Ingest jobs over landed documents, the ticker directory and watchlists.

Each job takes (spark, root), where root holds the input tables as Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import concepts, directory, documents, flatten
from quarterdeck.schemas import RAW_FACTS
from quarterdeck.sources.raw_batches import day_folder, write_raw_batch
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir

RUN_DAY = dt.date(2027, 1, 10)


def _directory(spark: SparkSession, root: str) -> DataFrame:
    return directory.ticker_directory(read_table(spark, root, "company_tickers"))


def _companies(spark: SparkSession, root: str) -> DataFrame:
    resolved = directory.resolve_watchlist(read_table(spark, root, "watchlist"), _directory(spark, root))
    return directory.requested_companies(resolved)


def _facts_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "companyfacts_docs")


def ticker_directory(spark: SparkSession, root: str) -> DataFrame:
    return _directory(spark, root)


def resolve_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return directory.resolve_watchlist(read_table(spark, root, "watchlist"), _directory(spark, root))


def unknown_watchlist_tickers(spark: SparkSession, root: str) -> DataFrame:
    return directory.unknown_watchlist_tickers(read_table(spark, root, "watchlist"), _directory(spark, root))


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.read_landed_documents(
        read_table(spark, root, "companyfacts_docs"), read_table(spark, root, "submissions_docs")
    )


def _tagged_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.tag_documents(read_table(spark, root, "companyfacts_docs"), documents.FACTS_KIND).unionByName(
        documents.tag_documents(read_table(spark, root, "submissions_docs"), documents.SUBMISSIONS_KIND)
    )


def quarantine_bad_documents(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Copy unusable documents to a quarantine folder and list them with their reason."""
    path = quarantine_path or new_work_dir(spark, "quarantine")
    quarantined = documents.quarantine_documents(_tagged_documents(spark, root), path)
    return quarantined.select("file_path", "kind", "cik", "reason")


def available_concepts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.available_concepts(_facts_docs(spark, root))


def select_core_concepts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.select_core_concepts(_facts_docs(spark, root))


def select_keyword_concepts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.select_keyword_concepts(_facts_docs(spark, root))


def select_first_concepts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.select_first_concepts(_facts_docs(spark, root))


def selected_concepts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.selected_concepts(_facts_docs(spark, root))


def flatten_company_facts(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_company_facts(_facts_docs(spark, root), _companies(spark, root))


def flatten_submissions(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_submissions(read_table(spark, root, "submissions_docs"), _companies(spark, root))


def resolve_period_end(spark: SparkSession, root: str) -> DataFrame:
    return flatten.resolve_period_end(_facts_docs(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return flatten.ingest_summary(_facts_docs(spark, root), _companies(spark, root))


def keep_selected_concepts(spark: SparkSession, root: str) -> DataFrame:
    return flatten.keep_selected_concepts(
        read_table(spark, root, "raw_companyfacts"), concepts.selected_concepts(_facts_docs(spark, root))
    )


def run_daily_ingest(
    spark: SparkSession,
    root: str,
    landing: str,
    run_day: dt.date = RUN_DAY,
    facts_docs: DataFrame | None = None,
    subs_docs: DataFrame | None = None,
) -> dict[str, str]:
    """The daily ingest: resolve the watchlist, flatten the requested companies' landed
    documents and land both raw batches (NDJSON, explicit nulls) under the run day.

    Every body is checked once and parsed once: the outcome of the checks and the concepts chosen are
    stored under the day, and the quarantine, both batches and the summary are made from them.
    Invalid documents are copied to the day's quarantine folder and never stop the run;
    a per-company summary is written beside the batches. Every output folder of the day is
    replaced, so a rerun of the same day leaves exactly one clean batch. The documents are the
    first landings under ``root`` unless given.
    """
    day = run_day.strftime("%Y%m%d")
    companies = _companies(spark, root)
    facts_docs = facts_docs or read_table(spark, root, "companyfacts_docs")
    subs_docs = subs_docs or read_table(spark, root, "submissions_docs")
    paths = {name: day_folder(landing, day, name) for name in ("quarantine", "summary", "checked", "catalog")}

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(paths[name])
        return spark.read.schema(rows.schema).parquet(paths[name])

    checked = kept(documents.read_landed_documents(facts_docs, subs_docs), "checked")
    columns = ("file_path", "landed_at", "body")
    both = facts_docs.select(*columns).unionByName(subs_docs.select(*columns))
    documents.copy_to_quarantine(both, checked, paths["quarantine"])

    wanted = checked.join(companies.select("cik").distinct(), "cik", "left_semi")
    of_kind = lambda kind: wanted.filter(F.col("kind") == kind)
    chosen = documents.newest_valid(facts_docs, of_kind(documents.FACTS_KIND))
    catalog = kept(flatten.with_chosen_facts(concepts.choose_concepts(chosen, keep_bodies=True)), "catalog")
    facts = flatten.fact_rows(flatten.observations(catalog), companies)
    paths["companyfacts"] = write_raw_batch(facts, landing, day, "companyfacts")
    filings = flatten.filing_rows(documents.newest_valid(subs_docs, of_kind(documents.SUBMISSIONS_KIND)), companies)
    paths["submissions"] = write_raw_batch(filings, landing, day, "submissions")
    flatten.summarize_catalog(catalog, companies).write.mode("overwrite").parquet(paths["summary"])
    return paths


def read_landed_facts(spark: SparkSession, landing: str, run_day: dt.date) -> DataFrame:
    day = run_day.strftime("%Y%m%d")
    return spark.read.schema(RAW_FACTS).json(day_folder(landing, day, "companyfacts")).withColumn(
        "batch_date", F.lit(day)
    )


def ingest_daily_batch(spark: SparkSession, root: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Run the daily ingest into a fresh landing folder and return the landed facts batch."""
    landing = new_work_dir(spark, "landing")
    run_daily_ingest(spark, root, landing, run_day)
    return read_landed_facts(spark, landing, run_day)
