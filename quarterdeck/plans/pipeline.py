"""The whole daily job as one Spark application: ingest, land, load, model, check, history.

Stages run in order and the job stops at the first one that fails, leaving every table of
the earlier stages in place; each stage writes under ``target``:

- ``landing/YYYYMMDD/{companyfacts,submissions,quarantine,summary}``: the day's batches;
- ``raw/vNNNNNN/{raw_companyfacts,raw_submissions}``: raw tables partitioned by landing day;
- ``facts/vNNNNNN``: the fact table, which each day extends and never rewrites;
- ``marks/YYYYMMDD``: the latest period end of the fact table before the day's first run;
- ``marts/vNNNNNN``: normalized facts, dimensions and the data-test report, a version per run;
- ``history/vNNNNNN``: the company history, a version per run;
- ``validation/vNNNNNN``: the validation report of the fact table and its outcome.

A version counts once Spark's _SUCCESS marker is in it. The raw tables and the fact table keep
one version; a first run that stopped while filling it leaves no marker, and the next run starts
a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import maintenance, models, quality
from quarterdeck.operators.documents import FACTS_KIND, SUBMISSIONS_KIND
from quarterdeck.plans import ingest, raw, warehouse
from quarterdeck.plans.maintenance import eager_mark, extend_fact_table
from quarterdeck.schemas import HISTORY, HISTORY_COLUMNS, RAW_SUBMISSION_COLUMNS, RAW_SUBMISSIONS
from quarterdeck.sources import fact_store
from quarterdeck.sources.storage import latest_version_path, mark_complete, next_version_path, path_exists
from quarterdeck.sources.tables import landed_documents, read_table
from quarterdeck.sources.workspace import new_work_dir

REPORT_SCHEMA = "stage string, status string, detail string"


class StageFailed(RuntimeError):
    def __init__(self, stage: str, detail: str, report: list[tuple[str, str, str]]):
        super().__init__(f"{stage} failed: {detail}")
        self.report = report


def seed_raw_tables(spark: SparkSession, root: str, base: str) -> str:
    """Fill a new version of the raw tables with the rows loaded so far."""
    names = ("raw_companyfacts", "raw_submissions")
    return raw.store_raw_version(spark, {n: read_table(spark, root, n) for n in names}, base)


def fact_table_path(spark: SparkSession, target: str) -> str | None:
    """Where the fact table of a warehouse is stored; None before its first run."""
    return latest_version_path(spark, f"{target.rstrip('/')}/facts")


def mark_before(spark: SparkSession, fact_table: str, path: str) -> dt.date:
    """The latest period end of the fact table before the day's first load, stored at ``path``
    ahead of that load, so that a repeated run loads from the same mark."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        mark = eager_mark(fact_store.read_fact_table(spark, fact_table))
        spark.createDataFrame([(mark,)], "mark date").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema("mark date").parquet(path).first()[0]


def build_warehouse(
    spark: SparkSession,
    root: str,
    target: str,
    run_day: dt.date = ingest.RUN_DAY,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Run the daily job for ``run_day`` over the inputs under ``root``.

    The raw tables, fact table and history start from those under ``root`` the first time;
    later runs extend them, and running a day again changes nothing. Returns one row per stage
    (stage, status, detail). With ``stop_on_failure`` a failed stage raises
    :class:`StageFailed`, whose ``report`` lists the stages run so far.
    """
    base = target.rstrip("/")
    landing, marts, history = (f"{base}/{n}" for n in ("landing", "marts", "history"))
    report: list[tuple[str, str, str]] = []

    def done(stage: str, ok: bool, detail: str) -> None:
        report.append((stage, "pass" if ok else "fail", detail))
        if not ok and stop_on_failure:
            raise StageFailed(stage, detail, report)

    tables = latest_version_path(spark, f"{base}/raw") or seed_raw_tables(spark, root, f"{base}/raw")
    fact_table = fact_table_path(spark, target) or fact_store.write_fact_table(
        read_table(spark, root, "financial_facts"), next_version_path(spark, f"{base}/facts")
    )
    paths = ingest.run_daily_ingest(
        spark, root, landing, run_day, landed_documents(spark, root, FACTS_KIND), landed_documents(spark, root, SUBMISSIONS_KIND)
    )
    bad = spark.read.parquet(paths["quarantine"]).count()
    done("ingest", True, f"{bad} documents quarantined")

    raw.load_day(spark, landing, tables, run_day)
    facts = raw.read_raw_table(spark, f"{tables}/raw_companyfacts")
    subs = raw.read_raw_table(spark, f"{tables}/raw_submissions", RAW_SUBMISSIONS, RAW_SUBMISSION_COLUMNS)
    counts = quality.table_row_counts(spark, {"raw_companyfacts": facts, "raw_submissions": subs}, ["raw_companyfacts", "raw_submissions"])
    done("load", all(r.passed for r in counts.collect()), "raw tables hold rows")

    def extend(quarterly: DataFrame) -> str:
        mark = mark_before(spark, fact_table, f"{base}/marks/{run_day:%Y%m%d}")
        extend_fact_table(spark, quarterly, fact_table, mark)
        return fact_table

    version = next_version_path(spark, marts)
    mart_paths = warehouse.build_marts_from(facts, subs, version, store_facts=extend)
    mark_complete(spark, version)
    tests = spark.read.parquet(mart_paths["_model_tests"])
    failed = [f"{r.relation}.{r.check_name}({r.column_name})={r.n_failed}" for r in tests.filter("NOT passed").collect()]
    done("model", not failed, "; ".join(failed) or "all data tests pass")

    validation = quality.validate(fact_store.read_fact_table(spark, fact_table))
    checked = next_version_path(spark, f"{base}/validation")
    stats = quality.summarize(quality.store_validation(validation, checked))
    mark_complete(spark, checked)
    done("validate", stats["success"], f"{stats['successful_expectations']}/{stats['evaluated_expectations']} expectations")

    previous = latest_version_path(spark, history)
    start = (
        spark.read.schema(HISTORY).parquet(previous).select(*HISTORY_COLUMNS)
        if previous
        else read_table(spark, root, "company_snapshot")
    )
    state = models.company_state(models.stage_submissions(subs))
    updated = maintenance.snapshot_history(start, maintenance.single_step(state))
    updated.write.parquet(next_version_path(spark, history))
    done("history", True, "new history version written")
    return spark.createDataFrame(report, REPORT_SCHEMA).withColumn("run_day", F.lit(run_day.isoformat()))


def run_daily_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the daily job and return the whole fact table; failed data tests are reported in the
    warehouse and withhold no rows."""
    out = target or new_work_dir(spark, "warehouse")
    build_warehouse(spark, root, out, stop_on_failure=False)
    return fact_store.read_fact_table(spark, fact_table_path(spark, out))
