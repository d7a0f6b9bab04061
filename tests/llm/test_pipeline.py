"""The whole preparation of training documents. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from runwatch.llm.tables import written


def test_stages_take_effect_in_turn(spark, documents, tmp_path):
    words = [f"wort{i}" for i in range(60)]
    leak = " ".join(f"probe{i}" for i in range(12))
    added = [(10_000, " ".join(words), "de", "s", 0), (10_001, " ".join(words[:-1] + ["ende"]), "de", "s", 0), (10_002, "123 456", None, "s", 0),
             (10_003, f"The text holds {leak} and goes on.", "en", "s", 0), (10_000, " ".join(words), "de", "s", 0)]
    docs = documents.unionByName(spark.createDataFrame(added, documents.schema))
    root = str(tmp_path)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, root), "stage")
        left.append([r["doc_id"] for r in docs.select("doc_id").collect() if r["doc_id"] >= 10_000])
        if name != "tokens":
            assert docs.columns == documents.columns
    assert sorted(left[0]) == [10_000, 10_000, 10_001, 10_003]
    assert len(left[1]) == 2 and 10_003 in left[1] and left[2] == [i for i in left[1] if i != 10_003]
    assert sorted(left[3]) == sorted(left[4])


def test_stages_on_odd_and_empty_tables(spark, odd, empty, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    for table in (odd, empty):
        for _, stage in corpus_pipeline.STAGES:
            table = written(stage(spark, table, root), "stage")


def test_rows_with_the_same_doc_id_or_none_are_judged_alone(spark, documents, tmp_path):
    leak = " ".join(f"probe{i}" for i in range(12))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [r["text"] for r in documents.filter("lang = 'en' and n_chars > 400").orderBy("doc_id").select("text").distinct().limit(2).collect()]
    for doc_id in (None, 10_000):
        rows = [(doc_id, text, None, "s", 0) for text in (*good, None, "12 34", f"The text holds {leak} and goes on.")]
        docs = documents.unionByName(spark.createDataFrame(rows, documents.schema)).withColumn("row_key", F.lit("x")).withColumn("doc", F.lit(1))
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = written(stage(spark, docs, str(tmp_path)), "stage")
        texts = [r["text"] for r in docs.select("text").collect()]
        assert all(text in texts for text in good) and not any(text is None or leak in text or text == "12 34" for text in texts)
