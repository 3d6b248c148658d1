import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_what_they_should_and_keep_the_rest(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(odd, "labels.parquet"))
    left = {"": docs}
    for name, step in corpus_pipeline.STAGES[:-1]:
        before = left[list(left)[-1]]
        left[name] = corpus_pipeline.stage(step(spark, before, odd), "test")
        assert left[name].schema.names == docs.columns
        assert left[name].join(before, "doc_id", "left_anti").count() == 0
    toxic = labels.where("toxic = 1").select("doc_id")
    clean = labels.where("toxic = 0").select("doc_id")
    assert left["toxicity"].join(toxic, "doc_id").count() < 0.15 * toxic.count()
    assert left["toxicity"].join(clean, "doc_id").count() > 0.97 * clean.join(docs, "doc_id").count()
    assert left["line dedup"].count() == left["toxicity"].count()
    tokens = corpus_pipeline.encode(spark, left["decontamination"], odd)
    assert tokens.count() == left["decontamination"].count()
    assert tokens.where((F.size("tokens") == 0) & (F.trim("text") != "")).count() == 0
