import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from lapsewise.llm import line_dedup
from lapsewise.llm.line_dedup import LineIndex, drop_repeated_lines


def brute_force(rows):
    clean = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(clean(line)) >= 10:
                holders[clean(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or doc_id in (None, min(holders.get(clean(x), {doc_id})))]
        yield doc_id, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("common_keys", [4096, 1])
def test_small_rows(spark, monkeypatch, common_keys):
    monkeypatch.setattr(line_dedup, "COMMON_KEYS", common_keys)
    rows = [(5, "Shared line one\nown text of five\n\nshort"), (3, " shared LINE one\t\nshort\nÄrger mit Ämtern"), (9, None), (10, ""),
            (7, "shared line one\nshared line one\närger mit ämtern\nÄrger mit Ämtern"), (None, "shared line one"), (-4, "ünf zeichö\nünf zeich"),
            (8, "ünf zeichö\nünf zeich"), (3, "shared line one"), (11, "\n\n"), (12, "x" * 100_000), (13, "X" * 100_000 + "\r")]
    rows += [(100 + i, f"shared line one\nline number {i % 5}") for i in range(40)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, n_lines string")
    got = [tuple(r) for r in drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_whole_table(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    digest = lambda r: (r[0], hashlib.sha256((r[1] or "").encode()).hexdigest(), *r[2:])
    got = drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(digest, got), key=str) == sorted(map(digest, brute_force(rows)), key=str)


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    index = LineIndex(keys[0, :40_000], keys[1, :40_000], np.arange(40_000), np.arange(40_000))
    numbers = index.find(*keys)
    assert sorted(numbers[:40_000]) == list(range(40_000))
    assert (index.owners[numbers[:40_000]] == np.arange(40_000)).all() and (numbers[40_000:] == -1).all()


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
