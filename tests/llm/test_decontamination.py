import os
import random
import re

from pyspark.sql import functions as F

from lapsewise.llm import decontamination
from lapsewise.llm.decontamination import find_leaks, find_whole_items


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(docs, items):
    items = [(i, s) for i, t in items if i is not None and (s := shingles(t))]
    return [(d, sorted({i for i, s in items if 100 * len(s & held) >= 80 * len(s)})) for d, t in docs for held in [shingles(t)]]


def found(df):
    return sorted(((r["doc_id"], [x["item_id"] for x in r["leaks"]]) for r in df.collect()), key=str)


def test_small_rows(spark, monkeypatch):
    random.seed(2)
    text = lambda n: " ".join(f"w{random.randrange(3000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 6, 12, 13, 20, 36, 60, 100, 300, 900])] + [(50, None), (None, text(9)), (51, "")]
    items.append((60, items[6][1]))
    docs = [(1, None), (2, ""), (3, text(20_000))]
    for i, (_, t) in enumerate(items):
        if t:
            docs += [(100 + i, text(random.randrange(5000)) + "\n" + t.upper() + " \t" + text(random.randrange(300))), (200 + i, t)]
            words = t.split()
            words[len(words) // 2] = "other"
            docs.append((300 + i, text(50) + " " + " ".join(words) + " " + text(3000)))
    frames = [spark.createDataFrame(docs * 2, "doc_id long, text string").withColumn("leaks", F.lit(1)), spark.createDataFrame(items, "item_id long, text string")]
    want = sorted(brute_force(docs * 2, items), key=str)
    assert found(find_leaks(*frames)) == want
    monkeypatch.setattr(decontamination, "ITEMS", 4)  # several passes
    assert found(find_leaks(*frames)) == want


def test_whole_table(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in ("documents", "benchmark"))
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert found(find_leaks(docs, items)) == sorted(want, key=str) and any(leaks for _, leaks in want)


def test_empty_tables(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in ("documents", "benchmark"))
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).where("size(leaks) = 0").count() == docs.count()


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "Paris"), (3, "水的沸点在标准大气压下是多少度？"), (4, "one two three four five"), (5, " "), (6, None), (7, "?!")]
    docs = [(1, 'He asked: "who wrote\nHamlet" in Paris, Paris.'), (2, "Who wrote Hamlets? Parisian"), (3, "问题：水的沸点在标准\n大气压下是多少度？答案"),
            (4, "水的沸点在标准大气压下是多少"), (5, None), (6, ""), (7, "Who wrote"), (8, "Hamlet one two three four five"), (9, "What?!")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: [tuple(x) for x in r["whole"]] for r in find_whole_items(*frames).collect()}
    assert got == {n: [] for n, _ in docs} | {1: [(1, "words"), (2, "chance")], 3: [(3, "characters")], 9: [(7, "chance")]}
