"""Reports over landed documents, fact versions and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.columns import QUARTERLY_PERIODS, REVENUE_CONCEPTS, cik_from_path, utc_date
from quarterdeck.operators.concepts import fact_bodies, namespaces
from quarterdeck.operators.documents import is_valid_object
from quarterdeck.operators.flatten import explode_observations, fiscal_year

# The fiscal quarters of a year end at most this many days before the year does.
QUARTER_SPAN_DAYS = 300
# Column of the statement and the concept it shows; revenue has two, see income_statements.
STATEMENT_FIGURES = {
    "cost_of_revenue": "us-gaap:CostOfRevenue",
    "gross_profit": "us-gaap:GrossProfit",
    "net_income": "us-gaap:NetIncomeLoss",
    "eps_diluted": "us-gaap:EarningsPerShareDiluted",
}
OBSERVATION = ("concept", "unit", "period_end", "val", "accn", "fy", "fp", "form", "filed")


def document_freshness(facts_docs: DataFrame, submissions_docs: DataFrame) -> DataFrame:
    """Per company, when its facts and its submissions last landed (valid or not) and the days
    between the two UTC dates. Bodies are not read."""
    nothing = F.lit(None).cast("timestamp")
    landings = facts_docs.select(
        cik_from_path("file_path").alias("cik"), F.col("landed_at").alias("facts"), nothing.alias("subs")
    ).unionByName(
        submissions_docs.select(
            cik_from_path("file_path").alias("cik"), nothing.alias("facts"), F.col("landed_at").alias("subs")
        )
    )
    latest = landings.filter(F.col("cik").isNotNull()).groupBy("cik").agg(
        F.max("facts").alias("facts_landed_at"), F.max("subs").alias("submissions_landed_at")
    )
    apart = F.abs(F.datediff(utc_date("facts_landed_at"), utc_date("submissions_landed_at")))
    return latest.withColumn("days_apart", apart)


def document_changes(facts_docs: DataFrame) -> DataFrame:
    """Observations added and withdrawn each time a company's facts document landed again.

    The valid documents of a company are numbered in landing order. An observation counts +1
    for its own document and -1 for the next one, so the sum per document is the change against
    the one before: one aggregate that combines map-side, and no comparison of documents in
    pairs. Only bodies of companies with several landings are shuffled and unnested.
    """
    named = facts_docs.select(cik_from_path("file_path").alias("cik"), "file_path", "landed_at", "body")
    usable = named.filter(F.col("cik").isNotNull() & is_valid_object("body"))
    landings = usable.select("cik", "landed_at", "file_path").distinct()
    company = Window.partitionBy("cik")
    numbered = landings.select(
        "*",
        F.row_number().over(company.orderBy("landed_at", "file_path")).alias("step"),
        F.count(F.lit(1)).over(company).alias("steps"),
    ).filter("steps > 1")
    again = usable.join(numbered, ["cik", "landed_at", "file_path"]).dropDuplicates(["cik", "step"])
    bodies = again.select("cik", "step", "steps", F.explode(fact_bodies(namespaces("body"))).alias("fact")).select(
        "cik", "step", "steps", F.col("fact.concept").alias("concept"), F.col("fact.body").alias("body")
    )
    obs = F.col("obs")
    observations = explode_observations(bodies, ["cik", "step", "steps"]).select(
        "cik", "step", "steps", "concept", "unit",
        obs["end"].alias("period_end"), obs["val"].try_cast("double").alias("val"), obs["accn"].alias("accn"),
        fiscal_year(obs["fy"]).alias("fy"), obs["fp"].alias("fp"), obs["form"].alias("form"), obs["filed"].alias("filed"),
    )
    marks = F.array(
        F.struct(F.col("step").alias("step"), F.lit(1).alias("n")),
        F.struct((F.col("step") + 1).alias("step"), F.lit(-1).alias("n")),
    )
    signed = observations.withColumn("mark", F.explode(marks)).filter("mark.step BETWEEN 2 AND steps")
    changes = signed.groupBy("cik", F.col("mark.step").alias("step"), *OBSERVATION).agg(F.sum("mark.n").alias("diff"))
    return changes.filter("diff <> 0").join(numbered, ["cik", "step"]).select(
        "cik", "file_path", "landed_at", *OBSERVATION,
        F.when(F.col("diff") > 0, "added").otherwise("withdrawn").alias("change"),
        F.abs("diff").alias("n"),
    )


def fact_value_history(staged: DataFrame) -> DataFrame:
    """Every value a fact has had, from the filing date that brought it to the one that changed
    it (NULL for the value still valid). Of several values filed on one day the greatest counts.
    Repeated loads combine map-side; the windows see one row per fact and filing date."""
    fact = ["cik", "concept", "unit", "period_end_date"]
    known = staged.filter(
        F.col("period_end_date").isNotNull() & F.col("filed").isNotNull() & F.col("value").isNotNull()
    )
    by_date = known.groupBy(*fact, "filed").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*fact).orderBy("filed")
    starts = by_date.withColumn("before", F.lag("value").over(in_order)).filter(
        ~F.col("value").eqNullSafe(F.col("before"))
    )
    return starts.select(
        *fact, "value", F.col("filed").alias("valid_from"), F.lead("filed").over(in_order).alias("valid_to")
    )


def income_statements(facts: DataFrame) -> DataFrame:
    """One row per company, period and currency with the core figures side by side. The currency
    is the unit up to its first slash, so figures per share join the statement of their currency."""
    def figure(concept: str):
        return F.max(F.when(F.col("concept") == concept, F.col("value")))

    core = facts.filter(F.col("concept").isin(*REVENUE_CONCEPTS, *STATEMENT_FIGURES.values()))
    currency = F.upper(F.substring_index("unit", "/", 1)).alias("currency")
    return core.groupBy("cik", "period_end_date", currency).agg(
        F.coalesce(*map(figure, REVENUE_CONCEPTS)).alias("revenue"),
        *[figure(concept).alias(name) for name, concept in STATEMENT_FIGURES.items()],
    )


def annual_vs_quarterly_revenue(staged: DataFrame) -> DataFrame:
    """Each annual revenue value against the sum of the quarters that end within its year.

    Per period the value filed last counts. One window over the company's series, ordered by
    day, sums the quarters up to 300 days back, so no annual row is joined with quarters.
    """
    annual = F.col("fp") == "FY"
    rows = staged.filter(
        F.col("concept").isin(*REVENUE_CONCEPTS)
        & F.col("fp").isin("FY", *QUARTERLY_PERIODS)
        & F.col("period_end_date").isNotNull()
        & F.col("value").isNotNull()
    )
    series = ["cik", "concept", "unit"]
    values = (
        rows.withColumn("unit", F.upper("unit"))
        .groupBy(*series, "period_end_date", annual.alias("annual"))
        .agg(F.max(F.struct("filed", "value"))["value"].alias("value"))
    )
    year = Window.partitionBy(*series).orderBy(F.unix_date("period_end_date")).rangeBetween(-QUARTER_SPAN_DAYS, 0)
    quarter = F.when(~F.col("annual"), F.col("value"))
    summed = values.select(
        "*", F.count(quarter).over(year).alias("n_quarters"), F.sum(quarter).over(year).alias("quarterly_value")
    )
    close = F.abs(F.col("quarterly_value") - F.col("value")) < 1
    return summed.filter("annual").select(
        *series, "period_end_date", "n_quarters", "quarterly_value", F.col("value").alias("annual_value"),
        F.when(F.col("n_quarters") == 4, close).alias("adds_up"),
    )


def daily_fact_changes(staged_by_day: DataFrame) -> DataFrame:
    """For every landing day, the facts that are new or whose latest filed value changed.

    A fact's value after a day is a running maximum, by filing date, over the best row of each day.
    Rows combine map-side per fact and day, so reloads cost nothing in the windows.
    """
    fact = ["cik", "concept", "unit", "period_end_date"]
    known = staged_by_day.filter(F.col("period_end_date").isNotNull() & F.col("value").isNotNull())
    best = known.groupBy("batch_date", *fact).agg(F.max(F.struct("filed", "value")).alias("best"))
    days = Window.partitionBy(*fact).orderBy("batch_date")
    after = best.withColumn("value", F.max("best").over(days)["value"])
    with_old = after.withColumn("old_value", F.lag("value").over(days))
    changed = ~F.col("value").eqNullSafe(F.col("old_value"))
    return with_old.filter(changed).select("batch_date", *fact, "value", "old_value")


def trailing_revenue_as_known(staged: DataFrame) -> DataFrame:
    """Twelve-month revenue of each series as it was known on every date on which a quarter was filed.

    A value holds from its filing to the next filing of the same quarter. It counts on the filing
    dates in that time whose latest known quarter ends at most 300 days later. Both sides are cut into
    spans of that length and meet there, so a long series is not compared with itself as a whole.
    """
    series = ["cik", "concept", "unit"]
    quarters = staged.filter(
        F.col("concept").isin(*REVENUE_CONCEPTS) & F.col("fp").isin(*QUARTERLY_PERIODS)
        & F.col("period_end_date").isNotNull() & F.col("value").isNotNull() & F.col("filed").isNotNull()
    ).withColumn("unit", F.upper("unit"))
    filings = quarters.groupBy(*series, "period_end_date", "filed").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*series, "period_end_date").orderBy("filed")
    values = filings.select(
        *series, F.col("period_end_date").alias("quarter"), "value", F.col("filed").alias("known_from"),
        F.lead("filed").over(in_order).alias("known_to"),
    )
    dates = filings.groupBy(*series, F.col("filed").alias("as_of")).agg(F.max("period_end_date").alias("latest"))
    so_far = Window.partitionBy(*series).orderBy("as_of")
    dates = dates.select(*series, "as_of", F.max("latest").over(so_far).alias("period_end_date"))

    span = lambda day: F.floor(F.unix_date(day) / (QUARTER_SPAN_DAYS + 1))
    spans = F.array(span("quarter"), span("quarter") + 1)
    met = dates.withColumn("span", span("period_end_date")).join(
        values.withColumn("span", F.explode(spans)), [*series, "span"]
    )
    counts = (
        F.datediff("period_end_date", "quarter").between(0, QUARTER_SPAN_DAYS)
        & (F.col("known_from") <= F.col("as_of"))
        & (F.col("known_to").isNull() | (F.col("known_to") > F.col("as_of")))
    )
    return met.filter(counts).groupBy(*series, "as_of", "period_end_date").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.when(F.count(F.lit(1)) == 4, F.sum("value")).alias("trailing_revenue"),
    )


def annual_revenue_ranking(staged: DataFrame) -> DataFrame:
    """Companies by annual revenue within each year and currency: place, share of the total, and the
    places gained since the year before.

    Companies are ranked within bands of similar revenue, and the sizes of the bands above are added,
    so no task orders all companies of a year.
    """
    annual = staged.filter(
        F.col("concept").isin(*REVENUE_CONCEPTS) & (F.col("fp") == "FY")
        & F.col("period_end_date").isNotNull() & F.col("value").isNotNull()
    ).select(
        F.year("period_end_date").alias("year"), F.upper("unit").alias("unit"), "cik", "concept",
        F.struct("period_end_date", "filed", "value").alias("row"),
    )
    latest = lambda concept: F.max(F.when(F.col("concept") == concept, F.col("row")))["value"]
    group = ["year", "unit"]
    revenue = annual.groupBy(*group, "cik").agg(F.coalesce(*map(latest, REVENUE_CONCEPTS)).alias("revenue"))
    size = F.least(F.log2(F.abs("revenue") + 1), F.lit(2000.0))
    banded = revenue.withColumn("band", F.floor(F.signum("revenue") * size * 4))
    bands = banded.groupBy(*group, "band").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
    above = Window.partitionBy(*group).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        *group, "band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
        F.sum("sum").over(Window.partitionBy(*group)).alias("total"),
    )
    inside = F.rank().over(Window.partitionBy(*group, "band").orderBy(F.desc("revenue")))
    placed = banded.withColumn("inside", inside).join(bands, [*group, "band"]).select(
        *group, "cik", "revenue", (F.col("above") + F.col("inside")).alias("place"),
        F.when(F.col("total") != 0, F.col("revenue") / F.col("total")).alias("share"),
    )
    years = Window.partitionBy("cik", "unit").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    return placed.withColumn("places_gained", F.when(follows, F.lag("place").over(years)) - F.col("place"))


def missing_quarter_runs(facts: DataFrame) -> DataFrame:
    """Runs of missing quarters in each series of period ends: the dates around them and their length.
    Neighbouring dates are as many quarters apart as their days make in years of 365.25 days."""
    dates = facts.select("cik", "concept", "period_end_date").distinct()
    series = Window.partitionBy("cik", "concept").orderBy("period_end_date")
    pairs = dates.select(
        "cik", "concept", F.col("period_end_date").alias("last_before"), F.lead("period_end_date").over(series).alias("first_after")
    )
    apart = F.round(F.datediff("first_after", "last_before") * 4 / 365.25).cast("bigint")
    return pairs.withColumn("n_missing", apart - 1).filter("n_missing > 0")
