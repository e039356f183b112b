"""What jobs leave behind in Spark's own folders, and how much text they hand to Python at once."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from courtbook.session import TEXT_ROWS, materialize, release


def test_a_stored_table_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = manager.getAllFiles()
        return {name for k in range(found.size()) if (name := found.apply(k).getName()).startswith("shuffle_")}

    before = files()
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    stored = materialize(counts, "counts")
    until = time.time() + 20
    while (left := files() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert stored.count() == counts.count() == 10
    release(stored)


def test_stages_hand_text_to_python_in_small_batches(spark):
    documents = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("en").alias("lang"),
                                                  F.lit("").alias("source"), F.lit(3).cast("long").alias("n_chars"))
    corpus_pipeline.cut_repeated_passages(spark, documents, "")
    sizes = documents.select("doc_id").mapInArrow(lambda batches: (pa.record_batch([pa.array([len(x)])], ["n"]) for x in batches), "n long")
    assert sizes.agg(F.max("n")).first()[0] <= TEXT_ROWS
