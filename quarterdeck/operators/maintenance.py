"""Incremental fact loads and the type-2 company history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import is_quarterly, unit_rank
from quarterdeck.operators.models import DEDUPE_KEYS, preference_key
from quarterdeck.schemas import FACT_COLUMNS, HISTORY_COLUMNS

DATE_FLOOR = dt.date(2000, 1, 1)
FACT_KEYS = ("cik", "concept", "period_end_date")


def high_water_mark(existing: DataFrame, floor: dt.date = DATE_FLOOR) -> Column:
    """The greatest period end of the whole target, or ``floor`` when it has none, as a
    scalar subquery that Spark evaluates once."""
    return existing.agg(F.coalesce(F.max("period_end_date"), F.lit(floor))).scalar()


def incremental_facts(candidates: DataFrame, existing: DataFrame | None = None, floor: dt.date = DATE_FLOOR) -> DataFrame:
    """Rows to append: every candidate without a target, else those dated strictly after the
    target's high-water mark (NULL dates never qualify). Rows are only ever appended, so
    late rows and restatements at or before the mark are not loaded."""
    if existing is None:
        return candidates
    return candidates.filter(F.col("period_end_date") > high_water_mark(existing, floor))


def replay_incremental(staged_by_day: DataFrame, mark: dt.date) -> DataFrame:
    """The daily incremental load replayed over every landing day, as one set of jobs.

    ``staged_by_day`` holds staged fact rows with their ``batch_date``; ``mark`` is the
    target's high-water mark before the first day. Day D's run deduplicates the rows landed
    up to D, keeps the quarterly ones and appends those dated after the current mark; the
    mark then becomes the greatest date appended so far. Returns the appended rows with
    ``appended_on``.

    Two facts make this a set computation. A group's kept row on day D is the best row
    landed up to D, i.e. a running minimum over the group's landing days. And since the mark
    is a running maximum, day D's mark is the greatest period end among groups whose kept
    row first passed the quarterly filter before D, so each group is appended at most once,
    on the first day its kept row passes, if its date beats that day's mark. Only groups
    dated after the starting mark can ever matter, and the per-day marks form a table with
    one row per landing day.
    """
    later = staged_by_day.filter(F.col("period_end_date") > F.lit(mark))
    best = F.min(
        F.struct(preference_key().alias("key"), *[F.col(c) for c in FACT_COLUMNS if c not in DEDUPE_KEYS])
    )
    per_day = later.groupBy(*DEDUPE_KEYS, "batch_date").agg(best.alias("best"))
    so_far = Window.partitionBy(*DEDUPE_KEYS).orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kept = per_day.select(*DEDUPE_KEYS, "batch_date", F.min("best").over(so_far).alias("kept"))
    passing = kept.filter(is_quarterly(F.col("kept.fp"), F.col("kept.form")))
    first = passing.groupBy(*DEDUPE_KEYS).agg(
        F.min("batch_date").alias("appended_on"), F.min_by("kept", F.col("batch_date")).alias("kept")
    )
    per_first_day = first.groupBy("appended_on").agg(F.max("period_end_date").alias("day_max"))
    earlier_days = Window.orderBy("appended_on").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_first_day.select(
        "appended_on",
        F.greatest(F.lit(mark), F.coalesce(F.max("day_max").over(earlier_days), F.lit(mark))).alias("day_mark"),
    )
    appended = first.join(marks, "appended_on").filter(F.col("period_end_date") > F.col("day_mark"))
    return appended.select(
        *[F.col(c) if c in DEDUPE_KEYS else F.col(f"kept.{c}").alias(c) for c in FACT_COLUMNS],
        F.col("appended_on"),
    )


def incremental_missed_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates at or before the target's mark that the target lacks or holds differently.

    The target is reduced to one row per key on the join's own partitioning, so the join
    can never multiply a candidate.
    """
    mark = existing.agg(F.max("period_end_date")).scalar()
    old = existing.select(*FACT_KEYS, F.col("value").alias("old_value")).dropDuplicates(list(FACT_KEYS))
    due = candidates.filter(F.col("period_end_date").isNotNull() & (F.col("period_end_date") <= mark))
    joined = due.join(old.withColumn("_present", F.lit(True)), list(FACT_KEYS), "left")
    reason = F.when(F.col("_present").isNull(), F.lit("missing")).when(
        ~F.col("value").eqNullSafe(F.col("old_value")), F.lit("restated")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*FACT_KEYS, "value", "old_value", "reason")
    )


def late_changes(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates that a stored fact table lacks, or that win against its row by the rule of
    deduplication: a better unit, or an equally good one and a later filing."""
    keys = list(FACT_KEYS)
    old = stored.select(*keys, unit_rank("unit").alias("_rank"), F.col("filed").alias("_filed"))
    rank = unit_rank("unit")
    later = F.col("filed").isNotNull() & (F.col("_filed").isNull() | (F.col("filed") > F.col("_filed")))
    wins = F.col("_rank").isNull() | (rank < F.col("_rank")) | ((rank == F.col("_rank")) & later)
    dated = candidates.filter(F.col("period_end_date").isNotNull())
    return dated.join(old, keys, "left").filter(wins).select(*FACT_COLUMNS)


def merged_partitions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The new content of every period that ``changes`` touch: the changes and the rows that stay."""
    touched = stored.join(changes.select("period_end_date").distinct(), "period_end_date", "left_semi")
    stay = touched.join(changes.select(*FACT_KEYS), list(FACT_KEYS), "left_anti")
    return stay.select(*FACT_COLUMNS).unionByName(changes)


def facts_with_company_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the company name of the history version valid on its filing date.

    An equi-join on cik with the validity range as a post-condition: a company has few
    versions, and a busy company's facts are split by adaptive skew handling.
    """
    f = facts.alias("f")
    h = history.select("cik", "company_name", "valid_from", "valid_to").alias("h")
    cond = (
        (F.col("f.cik") == F.col("h.cik"))
        & F.col("f.filed").isNotNull()
        & (F.col("h.valid_from") <= F.col("f.filed"))
        & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") > F.col("f.filed")))
    )
    return f.join(h, cond, "left").select(
        F.col("f.cik").alias("cik"),
        F.col("f.concept").alias("concept"),
        F.col("f.period_end_date").alias("period_end_date"),
        F.col("f.filed").alias("filed"),
        F.col("h.company_name").alias("company_name"),
        F.col("h.valid_from").alias("valid_from"),
    )


def version_id(cik: Column, filed: Column) -> Column:
    """Text id of a version: a digest of its key and its start, like other SCD2 tools."""
    return F.md5(F.concat_ws("|", cik, F.coalesce(filed.cast("string"), F.lit(""))))


def snapshot_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """Apply company states to a type-2 history, one step after another, in one pass.

    ``states`` holds (cik, step, company_name, filed): the company's state at each step
    (a run of the snapshot). Per company, versus its open version:

    - no open version: the first state with a filing date opens one (valid_from = updated_at = filed);
    - a state whose filed is strictly after every filed seen so far closes the open
      version at that date and opens a new one, even with an unchanged name;
    - equal, earlier or NULL filed changes nothing; companies without states stay as they are.

    Because a step only ever compares with the running maximum, every step is a window over
    the company's states ordered by step, not one join per step.
    """
    hist = history.select(*HISTORY_COLUMNS)
    open_versions = hist.filter(F.col("valid_to").isNull()).select(
        "cik", F.lit(True).alias("has_open"), F.col("filed").alias("open_filed")
    ).dropDuplicates(["cik"])
    steps = states.select("cik", "step", "company_name", "filed").join(open_versions, "cik", "left")
    has_open = F.coalesce(F.col("has_open"), F.lit(False))
    ordered = Window.partitionBy("cik").orderBy("step")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    threshold = F.greatest(F.col("open_filed"), F.max("filed").over(before))
    undated = has_open & F.col("open_filed").isNull()
    newer = threshold.isNull() | (F.col("filed") > threshold)
    opens = ~undated & F.col("filed").isNotNull() & newer
    events = steps.withColumn("opens", opens).filter("opens")
    new_versions = events.select(
        "cik",
        "company_name",
        "filed",
        version_id(F.col("cik"), F.col("filed")).alias("scd_id"),
        F.col("filed").alias("updated_at"),
        F.col("filed").alias("valid_from"),
        F.lead("filed").over(ordered).alias("valid_to"),
    )
    first_change = events.groupBy("cik").agg(F.min_by("filed", F.col("step")).alias("closed_at"))
    updated = hist.join(first_change, "cik", "left").select(
        *[c for c in HISTORY_COLUMNS if c != "valid_to"],
        F.when(F.col("valid_to").isNull() & F.col("closed_at").isNotNull(), F.col("closed_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    return updated.select(*HISTORY_COLUMNS).unionByName(new_versions.select(*HISTORY_COLUMNS))


def single_step(state: DataFrame) -> DataFrame:
    """States of one snapshot run, for :func:`snapshot_history`."""
    return state.select("cik", F.lit(1).alias("step"), "company_name", "filed")


def daily_states(staged_submissions_by_day: DataFrame) -> DataFrame:
    """The company state as of each landing day, from staged filings with ``batch_date``.

    Per company and day the filings combine map-side; a running maximum over the company's
    days then gives the state computed from every filing landed up to that day.
    """
    per_day = staged_submissions_by_day.groupBy("cik", "batch_date").agg(
        F.max(F.struct("filed", "company_name")).alias("latest")
    )
    running = Window.partitionBy("cik").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    best = F.max("latest").over(running)
    return per_day.select(
        "cik",
        F.col("batch_date").alias("step"),
        best["company_name"].alias("company_name"),
        best["filed"].alias("filed"),
    )
