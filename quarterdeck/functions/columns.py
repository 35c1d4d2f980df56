"""Column expressions shared by the jobs.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six core financial concepts, in the order the concept choice lists them.
CORE_CONCEPTS = (
    "us-gaap:Revenues",
    "us-gaap:SalesRevenueNet",
    "us-gaap:CostOfRevenue",
    "us-gaap:GrossProfit",
    "us-gaap:NetIncomeLoss",
    "us-gaap:EarningsPerShareDiluted",
)

# Readable labels of the core concepts; any other concept is its own label.
CONCEPT_LABELS = {
    "us-gaap:Revenues": "Revenue",
    "us-gaap:SalesRevenueNet": "Revenue",
    "us-gaap:CostOfRevenue": "Cost of Revenue",
    "us-gaap:GrossProfit": "Gross Profit",
    "us-gaap:NetIncomeLoss": "Net Income",
    "us-gaap:EarningsPerShareDiluted": "EPS (Diluted)",
}

# The two concepts that make up the revenue series.
REVENUE_CONCEPTS = ("us-gaap:Revenues", "us-gaap:SalesRevenueNet")

# Fallback keyword groups: lower-cased substrings of revenue-like and income-like names.
REVENUE_TERMS = ("revenue", "sales")
INCOME_TERMS = ("income", "earnings")

# A fact row is quarterly when its fiscal period is one of these, or its form one of those.
QUARTERLY_PERIODS = ("Q1", "Q2", "Q3", "Q4")
QUARTERLY_FORMS = ("10-Q", "10-K")

# Text of a plain decimal or E-notation number, nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text of a year-month-day date with hyphens; the calendar check comes from the parser.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# The company id in a landed file name: the digits between "CIK" and ".json".
CIK_IN_PATH = r"CIK([0-9]+)\.json$"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_cik(c: str | Column) -> Column:
    """Company id as text, left-padded with zeros to 10 characters; longer ids are kept whole."""
    text = col(c).cast("string")
    return F.when(F.length(text) >= 10, text).otherwise(F.lpad(text, 10, "0"))


def strict_date(c: str | Column) -> Column:
    """A date only for year-month-day text naming a real calendar day, else NULL."""
    text = col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def strict_double(c: str | Column) -> Column:
    """The number a decimal or E-notation text denotes, else NULL (never 'NaN', '1d', ' 1 ')."""
    text = col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def unit_rank(c: str | Column) -> Column:
    """1 for exactly USD or usd, 2 for any other unit containing upper-case USD, 3 otherwise."""
    unit = col(c)
    return (
        F.when(unit.isin("USD", "usd"), F.lit(1))
        .when(unit.contains("USD"), F.lit(2))
        .otherwise(F.lit(3))
    )


def concept_label(c: str | Column) -> Column:
    concept = col(c)
    expr = None
    for name, label in CONCEPT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(concept == name, F.lit(label))
    return expr.otherwise(concept)


def is_quarterly(fp: str | Column = "fp", form: str | Column = "form") -> Column:
    """True for quarterly periods and for 10-Q or 10-K forms; NULL-safe (NULL counts as no)."""
    return F.coalesce(
        col(fp).isin(*QUARTERLY_PERIODS) | col(form).isin(*QUARTERLY_FORMS), F.lit(False)
    )


def cik_from_path(c: str | Column) -> Column:
    """The company id written in a landed file name, as text with its zeros; NULL if absent."""
    return F.nullif(F.regexp_extract(col(c), CIK_IN_PATH, 1), F.lit(""))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def half_up_gigabytes(total_bytes: str | Column) -> Column:
    """Bytes as gigabytes (10^9) rounded to 2 decimals, halves up, exactly from the integer."""
    hundredths = F.call_function("div", col(total_bytes).cast("bigint") + F.lit(5_000_000), F.lit(10_000_000))
    return (hundredths.cast("double") / F.lit(100.0)).alias("gb")
