"""The whole corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_clean_distinct_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1").select("doc_id")
    packed = corpus_pipeline.run(spark, small_dir)
    used = packed.select("doc_id").distinct()
    assert used.join(docs, "doc_id", "left_anti").count() == 0

    # no text is left twice, and most good documents are still there
    texts = docs.join(used, "doc_id").groupBy(F.coalesce("text", F.lit(""))).count()
    assert texts.where("count > 1").count() == 0
    assert used.join(good, "doc_id").count() >= 0.6 * docs.join(good, "doc_id").select("text").distinct().count()

    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("held"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("held > 2048 OR held <> end").count() == 0
