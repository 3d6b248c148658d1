import os
import random
import re

import pytest

from lapsewise.llm.components import connected_components
from lapsewise.llm import minhash
from lapsewise.llm.minhash import near_duplicates


def brute_force(rows, words, percent):
    """Compare every pair of sets of the rows, which all have different ids."""
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in sets}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            low, high = sorted((len(sets[a]), len(sets[b])))
            if low and 100 * low >= percent * high and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def near_copies(n, words, changes):
    base = [f"w{random.randrange(500)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(random.randrange(changes)):
            copy[random.randrange(words)] = f"x{random.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("words,percent,group_rows", [(3, 85, 2000), (5, 80, 30)])
def test_small_rows(spark, monkeypatch, words, percent, group_rows):
    monkeypatch.setattr(minhash, "GROUP_ROWS", group_rows)
    random.seed(5)
    texts = [None, "", " \t\n", "one", "ONE\n", "one two", "one  two", "two one", "one two three", "É a b", "é a b", "ab c", "a bc"]
    for size, changes in ((60, 5), (200, 9), (800, 30)):
        texts += near_copies(80, size, changes)
    texts += ["same text here again and again"] * 50 + ["long " * 30_000, "x" * 50_000]
    rows = list(enumerate(texts, 10))
    random.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_whole_table(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == brute_force([tuple(r) for r in docs.collect()], 3, 85)


def test_rows_without_or_with_equal_ids(spark):
    rows = [(None, "a b c d e f"), (None, None), (4, "a b c d e f"), (4, "a b c d e f"), (4, "u v w x y z"), (9, "u v w x y z")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in got) == [
        ("4", 4, True)] * 3 + [("9", 4, False)] + [("None", None, True)] * 2
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000, 1000 + i) for i in range(300)] + [(5000, 4000), (4000, 5000), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 201)} | {1000 + i: 1000 for i in range(300)} | {4000: 4000, 5000: 4000}
    assert len(got) == len(want) and dict(map(tuple, got)) == want
