"""Flattening landed documents into raw rows.

The nested explodes run inside each document's task (no shuffle); bodies are parsed only for
concepts the three-tier choice kept, so the bulk of a document is never unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.operators.concepts import concept_catalog, fact_bodies, namespaces
from quarterdeck.operators.documents import latest_valid_documents
from quarterdeck.schemas import FACT_UNITS, RAW_FACT_COLUMNS, SUBMISSIONS_DOCUMENT


def period_end(obs: Column) -> Column:
    """The observation's end text if present and non-empty, else its fiscal year as text
    when present and non-zero, else NULL (the observation then gives no row)."""
    fy = obs["fy"]
    fy_usable = fy.isNotNull() & (fy != "") & ~fy.try_cast("double").eqNullSafe(F.lit(0.0))
    return F.coalesce(F.nullif(obs["end"], F.lit("")), F.when(fy_usable, fy))


def fiscal_year(fy: Column) -> Column:
    return F.coalesce(fy.try_cast("bigint"), fy.try_cast("double").try_cast("bigint"))


def explode_observations(facts: DataFrame, keys: list[str]) -> DataFrame:
    """From rows holding ``concept`` and the fact ``body`` text, one row per observation:
    keys..., concept, unit, obs_index (1-based), obs.

    Fact rows are first spread over tasks by (company, concept): a document is parsed by one
    task only down to its facts, so a company whose document holds a large share of all
    observations still has its facts' observations parsed and exploded in parallel.
    """
    facts = facts.repartition(*[F.col(k) for k in keys], F.col("concept"))
    units = facts.select(
        *keys, "concept", F.from_json("body", FACT_UNITS)["units"].alias("units")
    )
    per_unit = units.select(*keys, "concept", F.explode_outer("units").alias("unit", "observations"))
    return per_unit.select(
        *keys, "concept", "unit", F.posexplode("observations").alias("pos", "obs")
    ).select(*keys, "concept", "unit", (F.col("pos") + 1).cast("int").alias("obs_index"), "obs")


def _observation_columns(cik: str = "cik", ticker: str = "ticker") -> list[Column]:
    obs = F.col("obs")
    return [
        F.col(cik).alias("cik"),
        F.col(ticker).alias("ticker"),
        F.col("concept"),
        F.col("unit"),
        F.col("period_end_date"),
        obs["val"].alias("val"),
        obs["accn"].alias("accn"),
        fiscal_year(obs["fy"]).alias("fy"),
        obs["fp"].alias("fp"),
        obs["form"].alias("form"),
        obs["filed"].alias("filed"),
    ]


def selected_observations(docs: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """cik, concept, unit, obs_index, obs, period_end_date for the chosen concepts of each
    company's latest valid document, keeping only observations with a period end."""
    return observations(with_chosen_facts(concept_catalog(docs, keep_bodies=True, ciks=companies)))


def with_chosen_facts(catalog: DataFrame) -> DataFrame:
    """A concept catalog whose ``facts`` are only those of the chosen concepts."""
    return catalog.withColumn("facts", chosen_facts(F.col("facts"), F.col("selected")))


def chosen_facts(facts: Column, selected: Column) -> Column:
    """The facts of the selected concepts.

    Both columns are bound in one struct first. Spark may put a column's whole expression, here the
    parsing of the document, in place of its name, and inside a filter it would run for every fact.
    """
    bound = F.array(F.struct(facts.alias("facts"), selected.alias("selected")))
    return F.transform(
        bound, lambda b: F.filter(b["facts"], lambda f: F.array_contains(b["selected"], f["concept"]))
    )[0]


def observations(catalog: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Observations with a period end of every fact in a catalog, by company and ``per``.

    The outer explodes spare a test for empty arrays ahead of them, for which Spark would parse every
    body a second time; rows of empty arrays end at the explode of the observations.
    """
    chosen = catalog.select("cik", *per, F.explode_outer("facts").alias("fact")).select(
        "cik", *per, F.col("fact.concept").alias("concept"), F.col("fact.body").alias("body")
    )
    obs = explode_observations(chosen, ["cik", *per])
    return obs.withColumn("period_end_date", period_end(F.col("obs"))).filter(
        F.col("period_end_date").isNotNull()
    )


def flatten_company_facts(docs: DataFrame, companies: DataFrame) -> DataFrame:
    """One raw fact row per observation of each requested company's chosen concepts.

    ``companies`` holds (ticker, cik) pairs; a company listed under two tickers yields its
    rows once per ticker. The pair list is small and joins by broadcast after adaptive
    sizing; each document is exploded inside its own task.
    """
    return fact_rows(selected_observations(docs, companies), companies)


def fact_rows(obs: DataFrame, companies: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Raw fact rows of observations, once per ticker of their company, with ``per`` behind."""
    joined = obs.join(companies.select("cik", "ticker"), "cik", "inner")
    return joined.select(*_observation_columns(), *per).select(*RAW_FACT_COLUMNS, *per)


def resolve_period_end(docs: DataFrame) -> DataFrame:
    """cik, concept, unit, obs_index, period_end_date over every observation of every
    concept of every valid document; observations with no usable period end drop out."""
    valid = latest_valid_documents(docs)
    facts = valid.select("cik", F.explode(fact_bodies(namespaces("body"))).alias("fact")).select(
        "cik", F.col("fact.concept").alias("concept"), F.col("fact.body").alias("body")
    )
    obs = explode_observations(facts, ["cik"])
    return obs.select(
        "cik", "concept", "unit", "obs_index", period_end(F.col("obs")).alias("period_end_date")
    ).filter(F.col("period_end_date").isNotNull())


def rows_per_document(facts: Column, selected: Column) -> Column:
    """How many raw rows a document's chosen concepts give, counted inside the row:
    observations with a usable period end, over every unit of every chosen concept."""
    chosen_units = F.transform(
        chosen_facts(facts, selected),
        lambda f: F.from_json(f["body"], FACT_UNITS)["units"],
    )
    per_fact = F.transform(
        chosen_units,
        lambda units: F.aggregate(
            F.coalesce(F.map_values(units), F.array()),
            F.lit(0).cast("bigint"),
            lambda acc, obs: acc + F.coalesce(F.size(F.filter(obs, lambda o: period_end(o).isNotNull())), F.lit(0)),
        ),
    )
    return F.aggregate(per_fact, F.lit(0).cast("bigint"), lambda acc, n: acc + n)


def ingest_summary(docs: DataFrame, companies: DataFrame) -> DataFrame:
    """Per requested (ticker, cik): tier used (0 when nothing usable), core concepts found,
    rows produced. Each document is summarised inside its own row (one parse, no explode);
    the per-company results then meet the small pair list."""
    return summarize_catalog(concept_catalog(docs, keep_bodies=True, ciks=companies), companies)


def summarize_catalog(catalog: DataFrame, companies: DataFrame) -> DataFrame:
    """The ingest summary of a concept catalog that holds the facts' bodies."""
    cat = catalog.select(
        "cik",
        "tier",
        F.when(F.col("tier") > 0, F.size("core")).otherwise(0).alias("n_core"),
        rows_per_document(F.col("facts"), F.col("selected")).alias("n_rows"),
    )
    pairs = companies.select("cik", "ticker")
    return pairs.join(cat, "cik", "left").select(
        "cik",
        "ticker",
        F.coalesce("tier", F.lit(0)).cast("int").alias("tier"),
        F.coalesce("n_core", F.lit(0)).cast("bigint").alias("n_core"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def keep_selected_concepts(raw_facts: DataFrame, selected: DataFrame) -> DataFrame:
    """Raw rows whose (cik, concept) was chosen for that company, unchanged, never multiplied."""
    kept = raw_facts.join(selected.select("cik", "concept").distinct(), ["cik", "concept"], "left_semi")
    return kept.select(*raw_facts.columns)


def flatten_submissions(docs: DataFrame, companies: DataFrame, name_key: str = "companyName") -> DataFrame:
    """One row per recent filing of each requested company's latest valid submissions document.

    The accession array sets the row count; the form, filing date and report date at the same
    index fill the row, NULL where their array is shorter. A missing company name is ''.
    """
    schema = SUBMISSIONS_DOCUMENT if name_key == "companyName" else SUBMISSIONS_DOCUMENT.replace(
        "companyName", name_key
    )
    return filing_rows(latest_valid_documents(docs, companies), companies, schema, name_key)


def filing_rows(
    valid: DataFrame, companies: DataFrame, schema: str = SUBMISSIONS_DOCUMENT, name_key: str = "companyName",
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Raw filing rows of chosen documents, once per ticker of their company, with ``per`` behind."""
    doc = valid.join(companies.select("cik", "ticker"), "cik", "inner").select(
        "cik", "ticker", *per, F.from_json("body", schema).alias("doc")
    )
    recent = F.col("doc.filings.recent")
    rows = doc.select(
        "cik",
        "ticker",
        *per,
        F.coalesce(F.col("doc")[name_key], F.lit("")).alias("company_name"),
        recent.alias("recent"),
        F.posexplode(recent["accessionNumber"]).alias("pos", "accession_no"),
    )
    return rows.select(
        "cik",
        "ticker",
        "company_name",
        "accession_no",
        F.get(F.col("recent.form"), F.col("pos")).alias("form"),
        F.get(F.col("recent.filingDate"), F.col("pos")).alias("filed"),
        F.get(F.col("recent.reportDate"), F.col("pos")).alias("report_period"),
        *per,
    )
