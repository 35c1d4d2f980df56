"""Company-filings warehouse on Spark: document flattening, a deduplicated star schema,
incremental and type-2 maintenance, KPI and cost queries, and data-quality checks."""

__version__ = "0.1.0"
