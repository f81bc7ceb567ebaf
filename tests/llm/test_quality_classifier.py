import os

import numpy as np
from pyspark.sql import functions as F

from marginwatch.llm.jobs import quality_classifier_job
from marginwatch.llm.quality_classifier import STATISTICS, fit_quality, statistics, text_statistics

PLAIN = "Some quiet words, number {}, follow each other here. They end with a stop and say little more."
# Made up for the test: shouted text stands for poor quality.
LOUD = "BUY!! NOW!! NUMBER!! {}!! AND!! SAVE!! $$$ A!! LOT!! OF!! MONEY!! TODAY!!"


def test_statistics_of_odd_texts():
    for text in (None, "", " \n\t"):
        assert text_statistics(text) == [0.0] * len(STATISTICS)
    one = dict(zip(STATISTICS, text_statistics("Aa aa\naa aa\naa aa"), strict=True))
    assert np.isclose(one["word_length"], 2) and np.isclose(one["distinct_words"], 1 / 3) and np.isclose(one["distinct_lines"], 2 / 3)
    assert np.isclose(one["commonest_word"], 5 / 6) and np.isclose(one["capitals"], (1 / 12) ** 0.5)
    assert np.isfinite(text_statistics("long é " * 200_000)).all()


def scores(docs, labels):
    stats = docs.select("doc_id", F.col("text"), statistics(F.col("text")).alias("stats")).persist()
    model = fit_quality(stats.select("doc_id", "stats"), labels)
    return {r.doc_id: r.score for r in stats.select("doc_id", model.score(F.col("stats")).alias("score")).collect()}


def test_tells_unseen_good_from_poor_documents(spark, docs_of):
    docs = docs_of([(i, (LOUD if i % 4 == 0 else PLAIN).format(i)) for i in range(1200)] + [(5000, None), (None, PLAIN), (1, PLAIN)])
    labels = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).cast("int").alias("quality"))
    odd = spark.createDataFrame([(None, 1), (3, None), (9999, 0), (5, 1)], "doc_id long, quality int")
    got = scores(docs, labels.unionByName(odd))
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 1202
    assert all((got[i] >= 0.5) == (i % 4 != 0) for i in range(800, 1200))


def test_labels_that_teach_nothing(spark, docs_of):
    docs = docs_of([(1, PLAIN), (2, ""), (3, LOUD)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert set(scores(docs, none).values()) == {0.5}
    assert set(scores(docs, spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, quality int")).values()) == {0.0}
    assert scores(docs_of([]), none) == {}


def test_held_out_accuracy_of_the_job(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_classifier_job(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95
