"""Warehouse models: staging, deduplicated facts, the quarterly fact rows and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import (
    NUMBER_PATTERN,
    concept_label,
    is_quarterly,
    strict_date,
    strict_double,
    unit_rank,
)
from quarterdeck.schemas import FACT_COLUMNS, STAGED_FACT_COLUMNS

DEDUPE_KEYS = ("cik", "concept", "period_end_date")


def stage_company_facts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw facts: strict dates, numeric value, upper-cased ticker; no row dropped.

    ``keep`` names raw columns to carry along unchanged (for example ``batch_date``).
    """
    return raw.select(
        "cik",
        F.upper("ticker").alias("ticker"),
        "concept",
        "unit",
        strict_date("period_end_date").alias("period_end_date"),
        strict_double("val").alias("value"),
        "accn",
        "fy",
        "fp",
        "form",
        strict_date("filed").alias("filed"),
        *keep,
    )


def stage_submissions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw filings: strict dates, upper-cased ticker; no row dropped.

    ``keep`` names raw columns to carry along unchanged (for example ``batch_date``).
    """
    return raw.select(
        "cik",
        F.upper("ticker").alias("ticker"),
        "company_name",
        "accession_no",
        "form",
        strict_date("filed").alias("filed"),
        strict_date("report_period").alias("report_period"),
        *keep,
    )


def first_landings(raw: DataFrame) -> DataFrame:
    """Every distinct raw row once, under the first day it landed. Copies combine map-side."""
    columns = [c for c in raw.columns if c != "batch_date"]
    return raw.groupBy(*columns).agg(F.min("batch_date").alias("batch_date")).select(*raw.columns)


def raw_row_problems(raw: DataFrame) -> DataFrame:
    """Raw fact rows whose dates or value cannot be typed, with one flag per problem."""
    flagged = raw.select(
        "cik",
        "concept",
        "period_end_date",
        "val",
        "filed",
        "batch_date",
        strict_date("period_end_date").isNull().alias("bad_period_end"),
        (F.col("filed").isNotNull() & strict_date("filed").isNull()).alias("bad_filed"),
        (F.col("val").isNotNull() & ~F.col("val").rlike(NUMBER_PATTERN)).alias("bad_value"),
    )
    return flagged.filter(F.col("bad_period_end") | F.col("bad_filed") | F.col("bad_value"))


def preference_order(staged_columns: tuple[str, ...] = STAGED_FACT_COLUMNS) -> list[Column]:
    """Best unit first (USD, then other USD units), then the latest filing, NULL last.

    The remaining columns only make the order total, so reruns keep the same row; rows that
    tie on all of them are identical.
    """
    rest = [F.col(c).asc_nulls_first() for c in staged_columns if c not in DEDUPE_KEYS]
    return [unit_rank("unit").asc(), F.col("filed").desc_nulls_last(), *rest]


def dedupe_window() -> Window:
    return Window.partitionBy(*DEDUPE_KEYS).orderBy(*preference_order())


def gather_groups(staged: DataFrame) -> DataFrame:
    """The same rows with each deduplication group together, in parts of limited size.

    A part of a stored table can hold many millions of rows, and limiting its groups where it lies
    sorts them all in one task. Grouping by a hash of the key, not by the key itself, lets adaptive
    execution split a part that a large group overfills, since the later window shuffles again.
    """
    return staged.withColumn("_group", F.xxhash64(*DEDUPE_KEYS)).hint("rebalance", F.col("_group")).drop("_group")


def dedupe_facts(staged: DataFrame) -> DataFrame:
    """One fact per (cik, concept, period_end_date), a NULL date being one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the window's shuffle. With
    the groups gathered first, it leaves about one row of each, and repeated loads of the same
    observation end there. The key includes concept and date, so one busy company spreads over
    many tasks.
    """
    ranked = gather_groups(staged).withColumn("_rn", F.row_number().over(dedupe_window()))
    return ranked.filter(F.col("_rn") == 1).select(*FACT_COLUMNS)


def quarterly_facts(normalized: DataFrame) -> DataFrame:
    """Deduplicated facts that are quarterly or come from a 10-Q or 10-K form.

    The filter runs after deduplication on purpose: when a later non-quarterly filing wins,
    the period is absent from the quarterly facts.
    """
    return normalized.filter(is_quarterly())


def preference_key(staged_columns: tuple[str, ...] = STAGED_FACT_COLUMNS) -> Column:
    """The dedupe preference as one ascending, orderable struct (smallest is kept): the same
    order as :func:`preference_order`, with the latest filing first and a NULL filing last."""
    newest_first = F.coalesce(-F.unix_date(F.col("filed")), F.lit(2**31 - 1))
    rest = [F.col(c) for c in staged_columns if c not in DEDUPE_KEYS]
    return F.struct(unit_rank("unit").alias("_rank"), newest_first.alias("_newest"), *rest)


def dropped_amended_periods(staged: DataFrame) -> DataFrame:
    """Groups whose kept row fails the quarterly filter although some row of it passes.

    One aggregate per group finds both the kept row (the smallest preference key) and the
    number of passing rows; both combine map-side, so a group holding a large share of all
    rows is reduced before the shuffle.
    """
    kept = F.min(F.struct(preference_key().alias("key"), F.col("form"), F.col("fp"), is_quarterly().alias("passes")))
    grouped = staged.groupBy(*DEDUPE_KEYS).agg(kept.alias("kept"), F.count_if(is_quarterly()).alias("n_passing"))
    return grouped.filter(~F.col("kept.passes") & (F.col("n_passing") > 0)).select(
        *DEDUPE_KEYS,
        F.col("kept.form").alias("kept_form"),
        F.col("kept.fp").alias("kept_fp"),
        F.col("n_passing").cast("bigint"),
    )


def _preferred_name() -> Column:
    """The company name of the latest filing (name as tie-break); deterministic."""
    return F.max_by("company_name", F.struct(F.col("filed"), F.col("company_name")))


def dim_company(staged_submissions: DataFrame) -> DataFrame:
    """One row per company id with a name and its smallest non-null upper-cased ticker."""
    return staged_submissions.groupBy("cik").agg(
        _preferred_name().alias("company_name"), F.min("ticker").alias("ticker")
    )


def company_state(staged_submissions: DataFrame) -> DataFrame:
    """Each company's latest non-null filing date and a name: the input of the history."""
    return staged_submissions.groupBy("cik").agg(
        _preferred_name().alias("company_name"), F.max("filed").alias("filed")
    )


def label_concepts(facts: DataFrame) -> DataFrame:
    return facts.withColumn("concept_label", concept_label("concept"))


def dim_concept(normalized: DataFrame) -> DataFrame:
    """Every distinct concept of the normalized facts with its readable label."""
    return normalized.select("concept").distinct().select("concept", concept_label("concept").alias("concept_label"))
