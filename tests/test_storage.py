"""Round trips of landed batches and the stored fact table."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from quarterdeck.plans import raw, warehouse
from quarterdeck.schemas import RAW_FACT_COLUMNS, RAW_FACTS
from quarterdeck.sources import fact_store
from quarterdeck.sources.raw_batches import read_raw_batches, write_raw_batch, write_raw_batches
from quarterdeck.sources.tables import read_table
from quarterdeck.sources.workspace import new_work_dir


def _local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_write_raw_batch_spells_out_nulls_and_replaces_the_day(spark, sf001):
    landing = new_work_dir(spark, "test-landing")
    day_rows = read_table(spark, sf001, "raw_companyfacts").filter(F.col("batch_date") == "20261215")
    other = write_raw_batch(day_rows.limit(3).select(*RAW_FACT_COLUMNS), landing, "20261214")
    write_raw_batch(day_rows.limit(5).select(*RAW_FACT_COLUMNS), landing, "20261215")
    back = raw.write_raw_batch_day(spark, sf001, "20261215", landing)
    want = Counter(tuple(r) for r in day_rows.select(*RAW_FACT_COLUMNS).collect())
    assert Counter(tuple(r) for r in back.collect()) == want
    lines = [json.loads(line) for f in _local(f"{landing}/20261215").glob("*.json") for line in f.read_text().splitlines()]
    assert lines and all(set(obj) == set(RAW_FACT_COLUMNS) for obj in lines)
    assert spark.read.schema(RAW_FACTS).json(other).count() == 3


def test_many_days_land_in_their_own_folders_and_read_back(spark, sf001):
    landing = new_work_dir(spark, "test-landing")
    raw_rows = read_table(spark, sf001, "raw_companyfacts")
    write_raw_batches(raw_rows, landing)
    back = read_raw_batches(spark, landing, RAW_FACTS, None, RAW_FACT_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in raw_rows.collect())


def test_fact_table_round_trip_layout_and_pruning(spark, sf001):
    path = new_work_dir(spark, "test-fct")
    facts = read_table(spark, sf001, "financial_facts")
    stored = warehouse.write_fact_table(spark, sf001, path)
    assert stored.columns == facts.columns
    assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r) for r in facts.collect())
    assert fact_store.partition_columns(spark, path) == ["period_end_date"]
    audit = fact_store.audit_fact_layout(spark, path).agg(F.sum("n_rows"), F.sum("n_unsorted")).first()
    assert (audit[0], audit[1]) == (facts.count(), 0)
    plan = stored.filter("period_end_date >= date'2020-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period_end_date" in plan


def test_lookup_pushes_company_and_concept_to_the_scan(spark, sf001):
    from quarterdeck.operators.analytics import lookup_facts
    import datetime as dt

    path = new_work_dir(spark, "test-fct")
    fact_store.write_fact_table(read_table(spark, sf001, "financial_facts"), path)
    df = lookup_facts(fact_store.read_fact_table(spark, path), "0089990001", "us-gaap:Revenues", dt.date(2020, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cik), IsNotNull(concept), EqualTo(cik,0089990001)" in plan
    assert "PartitionFilters" in plan


def test_load_raw_tables_equals_the_landed_rows(spark, sf001):
    landing = new_work_dir(spark, "test-landing")
    write_raw_batches(read_table(spark, sf001, "raw_companyfacts"), landing, "companyfacts")
    write_raw_batches(read_table(spark, sf001, "raw_submissions"), landing, "submissions")
    paths = raw.load_raw_tables(spark, landing, new_work_dir(spark, "test-raw"))
    loaded = raw.read_raw_table(spark, paths["raw_companyfacts"])
    want = read_table(spark, sf001, "raw_companyfacts")
    assert Counter(tuple(r) for r in loaded.collect()) == Counter(tuple(r) for r in want.collect())


def test_append_raw_lands_each_row_once_per_later_load(spark, sf001):
    raw_rows = read_table(spark, sf001, "raw_companyfacts").filter(F.col("batch_date") <= "20261203")
    days = sorted(r[0] for r in raw_rows.select("batch_date").distinct().collect())
    path = new_work_dir(spark, "test-raw")
    for day in days:
        raw.append_raw(raw_rows.filter(F.col("batch_date") <= day), path)
    got = Counter(tuple(r) for r in spark.read.parquet(path).collect())
    want = Counter()
    for r in raw_rows.collect():
        want[tuple(r)] += sum(1 for d in days if d >= r.batch_date)
    assert got == want


def test_backfilled_days_are_marked_complete_and_never_overwritten(spark, sf001):
    import pytest

    from quarterdeck.sources.storage import path_exists

    landing = new_work_dir(spark, "test-landing")
    rows = read_table(spark, sf001, "raw_companyfacts").filter(F.col("batch_date") <= "20261202")
    paths = write_raw_batches(rows, landing, "companyfacts")
    assert paths and all(path_exists(spark, f"{p}/_SUCCESS") for p in paths)
    with pytest.raises(FileExistsError):
        write_raw_batches(rows, landing, "companyfacts")


def test_a_malformed_line_fails_the_read(spark, tmp_path):
    import pytest

    day = tmp_path / "20270110"
    day.mkdir()
    # A made-up batch: one good line and one cut-off line.
    good = json.dumps({c: None for c in RAW_FACT_COLUMNS} | {"cik": "0000000001", "fy": 2023})
    (day / "part-0.json").write_text(good + "\n" + '{"cik": "0000000002", "fy": 20', encoding="utf-8")
    with pytest.raises(Exception):
        read_raw_batches(spark, str(tmp_path), RAW_FACTS, None, RAW_FACT_COLUMNS).collect()
    (day / "part-0.json").write_text(good + "\n", encoding="utf-8")
    rows = read_raw_batches(spark, str(tmp_path), RAW_FACTS, None, RAW_FACT_COLUMNS).collect()
    assert [(r.cik, r.fy, r.batch_date) for r in rows] == [("0000000001", 2023, "20270110")]
