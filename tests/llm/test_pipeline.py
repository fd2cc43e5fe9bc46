"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, odd_rows, prose


def test_the_same_documents_stay_on_any_number_of_cores(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i % 70, 60)) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(9).write.parquet(f"{folder}/documents")
    cores = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(cores, "2")
        left = corpus_pipeline.near_copies_out(spark, spark.read.parquet(f"{folder}/documents"), folder)
        spark.conf.set(cores, "16")  # cores join before the result is read
        assert sorted(r.doc_id % 70 for r in left.collect()) == list(range(70))
    finally:
        spark.conf.unset(cores)


def test_stages(spark, tmp_path_factory, none):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    # Made-up credential.
    texts = [prose(i, 120) for i in range(40)] + [prose(0, 120), prose(1, 120) + " more", f"{prose(77, 90)} {item}", "spam " * 50, prose(78, 80) + " token = abcdef123456"]
    rows = [(i, t, "en", "s", len(t), "k", "i") for i, t in enumerate(texts)] + odd_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        empty = stage(spark, none, folder)
        assert empty.count() == 0
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        after = spark.read.parquet(f"{folder}/{number}")
        if name != "packing":
            assert after.columns == docs.columns
            left.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    quality, copies, bench, secrets = left
    assert 43 not in quality and {*range(11, 43), 44} <= quality
    assert {40, 41} & copies <= {40, 41} and len(copies & {40, 0}) == len(copies & {1, 41}) == 1
    assert copies - bench == {42} and secrets == bench
    final = spark.read.parquet(f"{folder}/3")
    assert "[secret]" in final.where("doc_id = 44").first().text and final.where("n_chars != char_length(text)").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
