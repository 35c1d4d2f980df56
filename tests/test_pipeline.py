"""The whole daily job, sources read from files, and models exposed to SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from quarterdeck.operators import quality
from quarterdeck.plans import maintenance, pipeline, warehouse
from quarterdeck.schemas import FACTS
from quarterdeck.sources import fact_store
from quarterdeck.sources.landed_files import read_landed_json
from quarterdeck.sources.storage import latest_version_path
from quarterdeck.sources.tables import read_table, register_views
from quarterdeck.sources.workspace import new_work_dir
from tests.helpers import multiset


def test_daily_job_stops_at_the_first_failing_stage_and_keeps_earlier_tables(spark, sf001):
    target = new_work_dir(spark, "test-pipeline")
    with pytest.raises(pipeline.StageFailed) as failure:
        pipeline.build_warehouse(spark, sf001, target)
    stages = [s for s, _, _ in failure.value.report]
    assert stages[:2] == ["ingest", "load"]
    assert failure.value.report[-1][1] == "fail"
    assert spark.read.parquet(f"{latest_version_path(spark, f'{target}/marts')}/dim_company").count() > 0


def test_daily_job_reports_every_stage_when_asked_to_continue(spark, sf001):
    target = new_work_dir(spark, "test-pipeline")
    report = pipeline.build_warehouse(spark, sf001, target, stop_on_failure=False).collect()
    assert [r.stage for r in report] == ["ingest", "load", "model", "validate", "history"]
    facts = multiset(fact_store.read_fact_table(spark, pipeline.fact_table_path(spark, target)).collect())
    old = multiset(fact_store.read_fact_table(spark, f"{sf001}/financial_facts.parquet").collect())
    assert not old - facts and len(facts) > len(old)
    again = pipeline.build_warehouse(spark, sf001, target, stop_on_failure=False).collect()
    assert [r.status for r in again] == [r.status for r in report]
    assert multiset(fact_store.read_fact_table(spark, pipeline.fact_table_path(spark, target)).collect()) == facts
    outcome = spark.read.parquet(f"{latest_version_path(spark, f'{target}/validation')}/summary").first()
    assert outcome.evaluated_expectations == 3


def test_raw_tables_left_half_filled_are_not_used(spark, sf001):
    target = new_work_dir(spark, "test-pipeline")
    few = read_table(spark, sf001, "raw_companyfacts").limit(10)
    few.write.partitionBy("batch_date").parquet(f"{target}/v000001/raw_companyfacts")  # stopped before the second table
    assert latest_version_path(spark, target) is None
    version = pipeline.seed_raw_tables(spark, sf001, target)
    assert latest_version_path(spark, target) == version
    for name in ("raw_companyfacts", "raw_submissions"):
        assert spark.read.parquet(f"{version}/{name}").count() == read_table(spark, sf001, name).count()


def test_fact_load_stopped_part_way_is_completed(spark):
    def fact(day, value):
        return ("1", "T", "c", "USD", dt.date(2024, 3, day), value, "a", None, 2024, "Q1", "10-Q")

    path = f"{new_work_dir(spark, 'test-facts')}/table"
    mark = dt.date(2024, 3, 1)
    fact_store.write_fact_table(spark.createDataFrame([fact(1, 1.0), fact(3, 3.0)], FACTS), path)
    day_rows = spark.createDataFrame([fact(1, 9.0), fact(2, 2.0), fact(3, 3.0)], FACTS)
    for _ in range(2):
        maintenance.extend_fact_table(spark, day_rows, path, mark)
        assert sorted(r.value for r in fact_store.read_fact_table(spark, path).collect()) == [1.0, 2.0, 3.0]


def test_failed_validation_is_stored_and_raises(spark):
    path = new_work_dir(spark, "test-validation")
    rows = spark.createDataFrame([(None, "c", 1.0)], "period_end_date date, concept string, value double")
    with pytest.raises(quality.ValidationError):
        quality.store_validation(quality.validate(rows), path, fail_on_error=True)
    summary = spark.read.parquet(f"{path}/summary").first()
    assert (summary.success, summary.unsuccessful_expectations) == (False, 1)


def test_landed_json_files_read_whole(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "companyfacts_docs").limit(5).collect()
    for d in docs:
        (tmp_path / d.file_path.split("/")[-1]).write_text(d.body, encoding="utf-8")
    got = read_landed_json(spark, str(tmp_path / "CIK*.json")).collect()
    assert Counter(r.body for r in got) == Counter(d.body for d in docs)
    assert {r.file_path.split("/")[-1] for r in got} == {d.file_path.split("/")[-1] for d in docs}


def test_models_and_inputs_are_queryable_with_sql(spark, sf001):
    register_views(spark, sf001)
    names = warehouse.register_models(spark, sf001)
    assert "fct_financials_quarterly" in names
    n = spark.sql("SELECT count(*) FROM fct_financials_quarterly").first()[0]
    assert n == warehouse.quarterly_facts(spark, sf001).count()
    assert spark.sql("SELECT count(*) FROM job_log").first()[0] == read_table(spark, sf001, "job_log").count()
