import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.llm.sharding import assign_shards, lookup_table, write_shards

NAMES = [f"s{i}" for i in range(20)]


def test_shares_are_even_and_stable():
    table = lookup_table(NAMES, 2003)
    counts = np.bincount(table)
    assert len(counts) == 20 and counts.max() - counts.min() <= 1
    fewer = lookup_table(NAMES[:-1], 2003)
    assert (fewer[table < 19] != table[table < 19]).mean() < 0.15
    assert (lookup_table(["one"]) == 0).all()
    for shards, slots in (([], None), (["a", "a"], None), (["a", "b"], 10)):
        with pytest.raises(ValueError):
            lookup_table(shards, slots)


def test_rows(spark, tmp_dir):
    rows = [(i % 500, "x", "old") for i in range(5000)] + [(None, str(i), "old") for i in range(3000)]
    got = assign_shards(spark.createDataFrame(rows, "id long, text string, shard string"), "id", NAMES, 2003).cache()
    assert got.count() == len(rows)
    assert got.where("id IS NOT NULL").groupBy("id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert max(r["count"] for r in got.where("id IS NULL").groupBy("shard").count().collect()) < 250
    path = os.path.join(tmp_dir, "shards")
    write_shards(got, path, file_rows=100)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select("id", "text", "shard").collect())) == sorted(map(str, got.select("id", "text", "shard").collect()))
    assert assign_shards(spark.createDataFrame([], "id long"), "id", NAMES).count() == 0
