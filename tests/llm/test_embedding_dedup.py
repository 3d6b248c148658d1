import os

import numpy as np
import pytest

from lapsewise.llm import embedding_dedup
from lapsewise.llm.embedding_dedup import similar_vectors


def brute_force(rows, least):
    """Compare all pairs of rows, which all have different ids."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    result = {i: [0, i] for i, _, _ in rows}
    for label in {x[2] for x in usable}:
        own = sorted((x for x in usable if x[2] == label), key=lambda x: x[0])
        matrix = np.array([v for _, v, _ in own])
        matrix = matrix / np.sqrt((matrix**2).sum(1))[:, None]
        linked = matrix @ matrix.T >= least
        np.fill_diagonal(linked, True)
        low = np.arange(len(own))
        for _ in own:
            new = np.where(linked, low, len(own)).min(1)
            if (new == low).all():
                break
            low = new
        for k, (i, _, _) in enumerate(own):
            result[i] = [int(linked[k].sum()) - 1, own[low[k]][0]]
    return {i: (n, c, i == c) for i, (n, c) in result.items()}


def answers(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("block,cost", [(2000, 2000), (7, 0)])
def test_small_rows(spark, monkeypatch, block, cost):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(embedding_dedup, "COPY_COST", cost)
    random = np.random.default_rng(8)
    vectors = list(random.normal(size=(200, 9)))
    vectors += [vectors[0] + random.normal(size=9) * 0.12 for _ in range(80)] + [vectors[1]] * 40 + [vectors[1] * 3]
    rows = [(i, [float(x) for x in v], i % 2 if i < 200 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 9, 0), (902, [1.0, None] + [0.0] * 7, 0), (903, [float("nan")] * 9, 0), (904, [float("inf")] * 9, 0), (905, rows[0][1], None), (906, [], 0)]
    order = random.permutation(len(rows))
    frame = spark.createDataFrame([rows[k] for k in order], "vec_id long, embedding array<double>, label int")
    assert answers(similar_vectors(frame, 0.98)) == brute_force(rows, 0.98)


def test_whole_table(spark, sf001):
    frame = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in frame.collect()]
    assert answers(similar_vectors(frame)) == brute_force(rows, 0.98)


def test_rows_without_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    got = similar_vectors(spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], schema)).collect()
    assert sorted((str(r["vec_id"]), r["n_links"], r["component_id"], r["kept"]) for r in got) == [("3", 1, 3, True)] * 2 + [("None", 0, None, True)]
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0
