"""The rebuild from landings, the late-fact merge and the daily ingest's number of body scans."""

from pyspark.sql import functions as F

from quarterdeck.operators import flatten
from quarterdeck.operators.documents import FACTS_KIND, SUBMISSIONS_KIND
from quarterdeck.plans import ingest, maintenance, raw, rebuild
from quarterdeck.schemas import FACT_COLUMNS, RAW_FACT_COLUMNS
from quarterdeck.sources import fact_versions
from quarterdeck.sources.tables import landed_documents, read_table
from tests.helpers import multiset, scale_root


def test_rebuild_gives_each_day_what_its_documents_give(spark, data_dir, tmp_path):
    root, target = scale_root(data_dir, "sf0.001"), str(tmp_path / "rebuild")
    rows = rebuild.rebuild_from_landings(spark, root, target)
    day = F.date_format("landed_at", "yyyyMMdd")
    companies = ingest._companies(spark, root)
    docs = landed_documents(spark, root, FACTS_KIND)
    days = [r.d for r in docs.groupBy(day.alias("d")).count().orderBy(F.desc("count"), "d").limit(3).collect()]
    assert days
    for d in days:
        want = flatten.flatten_company_facts(docs.filter(day == d), companies)
        got = rows.filter(F.col("batch_date") == d).select(*RAW_FACT_COLUMNS)
        assert multiset(got.collect()) == multiset(want.withColumn("val", F.col("val").try_cast("double")).collect())
    base = f"{target}/v000001"
    tests = spark.read.parquet(f"{base}/marts/_model_tests")
    assert tests.count() >= 7
    landed = docs.count() + landed_documents(spark, root, SUBMISSIONS_KIND).count()
    checked = spark.read.parquet(f"{base}/checked")
    assert checked.count() == landed
    assert spark.read.parquet(f"{base}/quarantine").count() == checked.filter("NOT valid OR cik IS NULL").count()
    again = rebuild.rebuild_from_landings(spark, root, target)
    assert multiset(again.collect()) == multiset(rows.collect())


def fact(cik, day, value, filed, unit="USD", concept="us-gaap:Revenues"):
    return (cik, "T", concept, unit, day, str(value), "a", 2024, "Q1", "10-Q", filed, "20270101")


def test_late_facts_rewrite_only_their_partitions(spark, tmp_path):
    base = str(tmp_path / "facts")
    columns = [*RAW_FACT_COLUMNS, "batch_date"]
    frame = lambda rows: spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'fy' else 'string'}" for c in columns))
    start = [fact("1", "2024-03-31", 1, "2024-05-01"), fact("1", "2024-06-30", 2, None), fact("2", "2024-09-30", 3, "2024-11-01")]
    assert len(maintenance.upsert_late(spark, frame(start), base)) == 3
    late = [
        fact("1", "2024-03-31", 9, "2024-05-01", "EUR"),  # a worse unit stays out
        fact("1", "2024-06-30", 7, "2024-08-01"),  # any filing date beats none
        fact("3", "2023-12-31", 4, None),  # a late period
        fact("2", "2024-09-30", 8, "2024-11-01"),  # a tie keeps the stored row
    ]
    written = maintenance.upsert_late(spark, frame(late), base)
    assert written == ["period_end_date=2023-12-31", "period_end_date=2024-06-30"]
    rows = {(r.cik, str(r.period_end_date)): r.value for r in fact_versions.read_facts(spark, base).collect()}
    assert rows == {("1", "2024-03-31"): 1, ("1", "2024-06-30"): 7, ("2", "2024-09-30"): 3, ("3", "2023-12-31"): 4}
    assert maintenance.upsert_late(spark, frame(late), base) == []
    assert fact_versions.partition_versions(spark, base)["period_end_date=2024-03-31"] == "v000001"
    assert fact_versions.read_facts(spark, base).columns == list(FACT_COLUMNS)
    assert fact_versions.read_facts(spark, str(tmp_path / "none")).count() == 0


def test_daily_ingest_reads_each_body_three_times(spark, data_dir, tmp_path):
    """Once to check it, once for the quarantine copy and once to parse it."""
    root = scale_root(data_dir, "sf0.001")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        reads.add(1)
        return body

    docs = read_table(spark, root, "companyfacts_docs")
    watched = docs.withColumn("body", counted.asNondeterministic()("body"))
    ingest.run_daily_ingest(spark, root, str(tmp_path / "landing"), facts_docs=watched)
    assert 0 < reads.value <= 3 * docs.count()


def test_raw_days_get_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select(
        *[F.col("id").cast("long" if c == "fy" else "string").alias(c) for c in RAW_FACT_COLUMNS],
        F.concat(F.lit("2027010"), (F.col("id") % 3 + 1).cast("string")).alias("batch_date"),
    )
    version = raw.store_raw_version(spark, {"raw_companyfacts": rows}, str(tmp_path / "raw"))
    files = spark.read.parquet(f"{version}/raw_companyfacts").select("batch_date", F.input_file_name().alias("f"))
    most = files.groupBy("batch_date").agg(F.count_distinct("f").alias("n")).agg(F.max("n")).first()[0]
    assert most <= 8  # the session's shuffle partitions, not the input's 40 tasks
