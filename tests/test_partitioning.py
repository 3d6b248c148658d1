"""Results do not depend on how the work is partitioned."""

import os

from compare import compare_frames
from conftest import data_root
from lapsewise.plans import features, training


def test_same_rows_under_other_partitioning(spark):
    d = os.path.join(data_root(), "odd")
    first = features.feature_table(spark, d).toPandas()
    split_first = training.stratified_split_rows(spark, d).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = features.feature_table(spark, d).toPandas()
        split_second = training.stratified_split_rows(spark, d).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert compare_frames(first, second, rtol=0, atol=0) is None
    assert compare_frames(split_first, split_second, rtol=0, atol=0) is None
