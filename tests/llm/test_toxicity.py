import os

from pyspark.sql import functions as F

from lapsewise.llm.toxicity import is_toxic, score_toxicity, train_toxicity


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    test = F.col("doc_id") % 4 == 1
    scored = score_toxicity(docs.where(test), network := train_toxicity(docs.where(~test), docs.where(~test)))
    counts = {(r["toxic"], r["called"]): r["count"] for r in scored.withColumn("called", is_toxic(network)).groupBy("toxic", "called").count().collect()}
    hits, missed, wrong = counts.get((1, True), 0), counts.get((1, False), 0), counts.get((0, True), 0)
    assert hits / (hits + missed) > 0.85 and hits / (hits + wrong) > 0.85


def test_odd_rows_and_tables(spark):
    # Made-up texts: one word marks the toxic ones.
    rows = [(i, f"plain words number {i} " + ("grumbleworst" + "abc"[i % 3] if i % 4 == 0 else ""), "en", int(i % 4 == 0), "x") for i in range(200)]
    rows += [(900, None, None, 1, "x"), (901, "", "en", None, "x"), (None, "no id", "xx", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, toxicity string")
    network = train_toxicity(docs, docs)
    got = score_toxicity(docs.union(docs), network).withColumn("called", is_toxic(network)).collect()
    assert len(got) == 2 * len(rows)
    assert all(r["called"] == (r["toxic"] == 1) for r in got if r["doc_id"] is not None and r["doc_id"] < 200)
    assert len({r["toxicity"] for r in got if r["doc_id"] in (900, 901)}) == 1
    long = spark.createDataFrame([("word " * 200_000 + "grumbleworstz", "en"), ("a" * 100_000, "en")], "text string, lang string")
    assert [r["called"] for r in score_toxicity(long, network).withColumn("called", is_toxic(network)).collect()] == [True, False]
    for labels in (docs.limit(0), docs.where("toxic = 0")):
        assert all(0 <= r["toxicity"] < 0.5 for r in score_toxicity(docs, train_toxicity(docs, labels)).collect())
