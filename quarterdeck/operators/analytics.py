"""KPI and inspection queries over the fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import QUARTERLY_PERIODS, REVENUE_CONCEPTS, unit_rank
from quarterdeck.schemas import RAW_FACT_COLUMNS

TTM_ROWS = 4
MAX_QUARTER_DAYS = 100


def revenue_facts(quarterly: DataFrame) -> DataFrame:
    """The revenue series: both revenue concepts, any unit."""
    return quarterly.filter(F.col("concept").isin(*REVENUE_CONCEPTS)).select(
        "cik", "concept", "period_end_date", "value"
    )


def _by_period(cik_window: Window) -> Window:
    return cik_window.orderBy(F.col("period_end_date").asc_nulls_first(), F.col("concept"))


def ttm_revenue(revenue: DataFrame) -> DataFrame:
    """Each revenue row plus the three rows before it, per company, by period end.

    This counts rows, not months: gaps, annual rows and a date reported under both revenue
    concepts each count as a row. The window is per company; after deduplication a company
    holds one row per concept and period, so even the busiest company stays small.
    """
    frame = _by_period(Window.partitionBy("cik")).rowsBetween(-(TTM_ROWS - 1), Window.currentRow)
    return revenue.select(
        "cik", "concept", "period_end_date", F.sum("value").over(frame).alias("ttm_revenue")
    )


def revenue_growth(quarterly: DataFrame) -> DataFrame:
    """Each quarter's revenue against the quarter before it: the previous value, the change and
    the relative change.

    Only rows of fiscal quarters count, and only within one concept and unit, so a year is never
    set against a quarter nor one currency against another. The previous value is NULL when the
    row before ended more than 100 days earlier, because a quarter is missing in between.
    """
    series = Window.partitionBy("cik", "concept", "unit").orderBy("period_end_date")
    quarters = quarterly.filter(
        F.col("concept").isin(*REVENUE_CONCEPTS)
        & F.col("fp").isin(*QUARTERLY_PERIODS)
        & F.col("period_end_date").isNotNull()
    ).select("cik", "concept", F.upper("unit").alias("unit"), "period_end_date", "value")
    adjacent = F.datediff("period_end_date", F.lag("period_end_date").over(series)) <= MAX_QUARTER_DAYS
    with_prev = quarters.select("*", F.when(adjacent, F.lag("value").over(series)).alias("previous_value"))
    change = F.col("value") - F.col("previous_value")
    return with_prev.select(
        "*",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, change / F.abs(F.col("previous_value"))).alias("growth"),
    )


def latest_ttm_revenue(ttm: DataFrame) -> DataFrame:
    """Each company's trailing revenue at its latest period end."""
    latest = Window.partitionBy("cik").orderBy(
        F.col("period_end_date").desc_nulls_last(), F.col("concept").desc()
    )
    return (
        ttm.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select("cik", "period_end_date", "ttm_revenue")
    )


def filing_lag_by_company(quarterly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per company, days from period end to filing over facts with both dates: count,
    mean, approximate median and 95th percentile (mergeable sketches, so a company holding a
    large share of the rows is summarised map-side), and the longest lag."""
    lag = F.datediff("filed", "period_end_date")
    dated = quarterly.filter(F.col("filed").isNotNull() & F.col("period_end_date").isNotNull()).select(
        "cik", lag.alias("lag_days")
    )
    agg = dated.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.percentile_approx("lag_days", [0.5, 0.95], accuracy).alias("q"),
        F.max("lag_days").alias("max_lag_days"),
    )
    return agg.select(
        "cik",
        "n_facts",
        "avg_lag_days",
        F.col("q")[0].alias("p50_lag_days"),
        F.col("q")[1].alias("p95_lag_days"),
        "max_lag_days",
    )


def concept_unit_mix(staged: DataFrame) -> DataFrame:
    """Per concept, how many deduplicated facts carry a US-dollar unit (rank 1), another USD unit
    (rank 2) or anything else (rank 3), and for how many the unit decided: a later filing reported
    the fact in a less preferred unit and was passed over. Aggregates only, combined map-side."""
    newest_first = F.coalesce(-F.unix_date("filed"), F.lit(2**31 - 1))
    facts = staged.groupBy("cik", "concept", "period_end_date").agg(
        F.min(F.struct(unit_rank("unit").alias("rank"), newest_first.alias("newest"))).alias("kept"),
        F.min(newest_first).alias("newest"),
    )
    return facts.groupBy("concept").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(F.col("kept.rank") == 1).alias("n_usd"),
        F.count_if(F.col("kept.rank") == 2).alias("n_other_usd"),
        F.count_if(F.col("kept.rank") == 3).alias("n_other_units"),
        F.count_if(F.col("kept.newest") > F.col("newest")).alias("n_decided_by_unit"),
    )


def restatement_impact(staged: DataFrame) -> DataFrame:
    """Per company, revenue concept, unit and period: the value first filed against the value
    filed last (filing date, then accession and value break ties), the change, and how
    many filings reported it. Only rows with a filing date and a value count; both ends
    come from mergeable min/max aggregates, so repeated loads combine map-side."""
    dated = staged.filter(
        F.col("concept").isin(*REVENUE_CONCEPTS)
        & F.col("filed").isNotNull()
        & F.col("value").isNotNull()
        & F.col("period_end_date").isNotNull()
    )
    order = F.struct("filed", F.coalesce("accn", F.lit("")).alias("accn"), "value")
    agg = dated.groupBy("cik", "concept", F.upper("unit").alias("unit"), "period_end_date").agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.count_distinct("accn").alias("n_filings"),
    )
    return agg.select(
        "cik",
        "concept",
        "unit",
        "period_end_date",
        F.col("first.filed").alias("first_filed"),
        F.col("first.value").alias("first_value"),
        F.col("last.filed").alias("last_filed"),
        F.col("last.value").alias("last_value"),
        (F.col("last.value") - F.col("first.value")).alias("change"),
        "n_filings",
    )


def company_name_changes(history: DataFrame) -> DataFrame:
    """Each version of the company history that starts under a new name (the first version
    of a company included), with the name it replaced. A window per company over its few
    versions."""
    versions = Window.partitionBy("cik").orderBy(F.col("valid_from").asc_nulls_first(), F.col("scd_id"))
    with_prev = history.select(
        "cik", "company_name", "valid_from", F.lag("company_name").over(versions).alias("previous_name"),
        F.row_number().over(versions).alias("_n"),
    )
    changed = (F.col("_n") == 1) | ~F.col("company_name").eqNullSafe(F.col("previous_name"))
    return with_prev.filter(changed).select("cik", "valid_from", "previous_name", "company_name")


def lookup_facts(facts: DataFrame, cik: str, concept: str, since: dt.date) -> DataFrame:
    """One company's series for one concept from a date on (inclusive).

    On the stored fact table the date test prunes partitions and the company and concept
    tests reach the Parquet reader as pushed filters.
    """
    return facts.filter(
        (F.col("period_end_date") >= F.lit(since))
        & (F.col("cik") == F.lit(cik))
        & (F.col("concept") == F.lit(concept))
    ).select("cik", "concept", "period_end_date", "value")


def count_facts(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).alias("total_rows"))


def count_recent_facts(facts: DataFrame, since: dt.date) -> DataFrame:
    return facts.filter(F.col("period_end_date") >= F.lit(since)).agg(
        F.count(F.lit(1)).alias("recent_rows")
    )


def preview(
    df: DataFrame, n: int = 1000, columns: tuple[str, ...] | None = None, order_by: tuple[str, ...] | None = None
) -> DataFrame:
    """A preview of up to n rows, optionally projected (the limit is the feature). Unordered
    by default; with ``order_by`` it is a repeatable top-n (Spark keeps n rows per task)."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def company_fact_coverage(facts: DataFrame) -> DataFrame:
    """Per company: rows, distinct concepts, first and last period end."""
    return facts.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("concept").alias("n_concepts"),
        F.min("period_end_date").alias("first_period"),
        F.max("period_end_date").alias("last_period"),
    )


def restated_facts(staged: DataFrame) -> DataFrame:
    """Facts reported with at least two distinct values across filings.

    Rows are first reduced to distinct (key, value, accn, filed) combinations with a
    map-side combine, so repeated loads cost nothing in the distinct counts.
    """
    keys = ["cik", "concept", "unit", "period_end_date"]
    distinct_rows = staged.select(*keys, "value", "accn", "filed").distinct()
    grouped = distinct_rows.groupBy(*keys).agg(
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_distinct("accn").alias("n_filings"),
        F.max("filed").alias("last_filed"),
    )
    return grouped.filter(F.col("n_values") >= 2)


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct rows, extra copies, and distinct rows already seen on
    an earlier day.

    A row stands for itself by the SHA-256 digest of its columns, so only digests are
    shuffled. They are counted per day first with a map-side combine, which collapses a row
    loaded many times; one window over the digest then finds the first day it landed.
    """
    row = F.unhex(F.sha2(F.to_json(F.struct(*RAW_FACT_COLUMNS)), 256))
    per_day = raw.groupBy(row.alias("row"), "batch_date").agg(F.count(F.lit(1)).alias("copies"))
    first_day = F.min("batch_date").over(Window.partitionBy("row"))
    marked = per_day.withColumn("seen_before", F.col("batch_date") > first_day)
    return marked.groupBy("batch_date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_extra"),
        F.count_if("seen_before").alias("n_seen_before"),
    )


def approx_distinct_filings(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per company: estimated distinct filings (HyperLogLog++, mergeable), exact row count."""
    return raw.groupBy("cik").agg(
        F.approx_count_distinct("accn", rsd).alias("approx_filings"),
        F.count(F.lit(1)).alias("n_rows"),
    )
