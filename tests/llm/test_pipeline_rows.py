"""The corpus pipeline on odd rows, all made up: nulls, repeated rows, extra columns and no rows at all."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, root string"


def test_stages_take_odd_rows(spark, tmp_path):
    prose = "a plain text about boats and rivers with some more words in it "
    rows = [(i, prose + f"number {i} " * (i + 3), "en", f"s{i % 2}", 0, 0.5, "x") for i in range(12)]
    rows += [(20, None, None, None, None, None, None), (21, "", "en", "s0", 0, 1.0, ""), rows[3], rows[3], (None, "no id", "en", "s1", 5, 0.0, "y")]
    root = str(tmp_path)
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "a benchmark text that nobody copied, of sixty characters or more")], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet"
    )
    for given in (rows, []):
        docs = spark.createDataFrame(given, SCHEMA)
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{root}/{len(given)}-{name}"
            stage(spark, docs, root).write.parquet(path)
            docs = spark.read.parquet(path)
            if i < 3:
                kept = [r.doc_id for r in docs.collect()]
                assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", ")
                assert set(range(12)) <= set(kept) if given else not kept
        assert {"shard", "slot"} <= set(docs.columns) and (docs.count() > 0) == bool(given)
