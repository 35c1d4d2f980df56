"""Landed filing documents: tagging, validity, quarantine and choosing one per company.

A document is one row (file_path, landed_at, body). Everything here is a projection or a
small aggregate over the narrow (cik, landed_at, file_path) columns; bodies never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.columns import cik_from_path
from quarterdeck.schemas import DOCUMENT_TOP

FACTS_KIND = "companyfacts"
SUBMISSIONS_KIND = "submissions"


def parse_top(body: str | Column = "body") -> Column:
    """The top-level object as name -> JSON text, in document order; NULL if not an object."""
    return F.from_json(body, DOCUMENT_TOP)


def is_valid_object(body: str | Column = "body") -> Column:
    """True exactly when the body is one well-formed JSON document with an object at top level.

    The reader stops after the first complete value, so the body is parsed inside an array, which
    must then hold one object, and inside an object, which text after an extra closing brace or
    bracket would end early.
    """
    text = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "struct<d:map<string,string>>", strict)
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & held["d"].isNotNull(), F.lit(False))


def tag_documents(docs: DataFrame, kind: str) -> DataFrame:
    """file_path, kind, cik (from the file name), landed_at, valid, body."""
    return docs.select(
        "file_path",
        F.lit(kind).alias("kind"),
        cik_from_path("file_path").alias("cik"),
        "landed_at",
        is_valid_object("body").alias("valid"),
        "body",
    )


def read_landed_documents(facts_docs: DataFrame, submissions_docs: DataFrame) -> DataFrame:
    """Every landed document of both kinds, tagged with kind, company id and validity."""
    return (
        tag_documents(facts_docs, FACTS_KIND)
        .unionByName(tag_documents(submissions_docs, SUBMISSIONS_KIND))
        .drop("body")
    )


def bad_documents(tagged: DataFrame) -> DataFrame:
    """Documents that cannot be processed, with the reason: a bad name or invalid JSON."""
    reason = F.when(F.col("cik").isNull(), F.lit("bad_name")).when(
        ~F.col("valid"), F.lit("invalid_json")
    )
    return tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def quarantine_documents(tagged: DataFrame, path: str) -> DataFrame:
    """Copy unusable documents, bodies and reasons included, to a quarantine folder.

    Returns the quarantined rows read back, so a reader sees exactly what was set apart.
    """
    bad = bad_documents(tagged).select("file_path", "kind", "cik", "reason", "landed_at", "body")
    bad.write.mode("overwrite").parquet(path)
    return bad.sparkSession.read.parquet(path)


def latest_valid_documents(docs: DataFrame, ciks: DataFrame | None = None) -> DataFrame:
    """One document per company id: the valid one landed last (file_path breaks ties).

    The choice is made on narrow columns and joined back on file_path and landed_at, since a
    document may land again under its old path; the chosen set has one row per company, so
    adaptive execution broadcasts it and bodies stay in place.
    ``ciks`` (a frame with a ``cik`` column) limits the work to requested companies.
    """
    tagged = docs.select("file_path", "landed_at", cik_from_path("file_path").alias("cik"), "body")
    if ciks is not None:
        tagged = tagged.join(ciks.select("cik").distinct(), "cik", "left_semi")
    # Invalid documents have no such struct, so max passes over them.
    newest_valid = F.when(is_valid_object("body"), F.struct("landed_at", "file_path"))
    chosen = (
        tagged.filter(F.col("cik").isNotNull())
        .groupBy("cik")
        .agg(F.max(newest_valid).alias("newest"))
        .select("cik", "newest.file_path", "newest.landed_at")
    )
    return tagged.join(chosen, ["cik", "file_path", "landed_at"], "left_semi")


def newest_valid(docs: DataFrame, checked: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The bodies of each company's valid document landed last: cik, ``per``, file_path, landed_at, body.

    ``checked`` tells which documents are valid (see :func:`read_landed_documents`), so bodies are not
    parsed for the choice. With ``per``, columns of ``checked`` such as the landing day, one document
    is chosen for each of their values. The choice is an aggregate over narrow rows.
    """
    newest = checked.filter(F.col("valid") & F.col("cik").isNotNull()).groupBy("cik", *per).agg(
        F.max(F.struct("landed_at", "file_path")).alias("newest")
    )
    chosen = newest.select("cik", *per, "newest.file_path", "newest.landed_at")
    return docs.select("file_path", "landed_at", "body").join(chosen, ["file_path", "landed_at"]).select(
        "cik", *per, "file_path", "landed_at", "body"
    )


def copy_to_quarantine(docs: DataFrame, checked: DataFrame, path: str) -> None:
    """Copy the documents that ``checked`` finds unusable, bodies and reasons included, to a folder."""
    bad = bad_documents(checked).select("file_path", "landed_at", "kind", "cik", "reason")
    rows = docs.join(bad, ["file_path", "landed_at"]).select("file_path", "kind", "cik", "reason", "landed_at", "body")
    rows.write.mode("overwrite").parquet(path)
