import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lapsewise.llm.fingerprints import added, balances, fingerprint, likeness, removed, text_vector

random.seed(6)


def made_up(n, sentences=3):
    return [" ".join("".join(random.choice("abcdé漢") for _ in range(9)) + random.choice(".!?") for _ in range(sentences)) for _ in range(n)]


def parts(text):
    return Counter(("p", x) for x in text.split("\n")) + Counter(("s", x) for x in re.split(r"\n|(?<=[.!?]) ", text))


def test_order_does_not_matter_but_every_paragraph_does(spark):
    lines = made_up(40) + ["", "same", "same"]
    mixed = random.sample(lines, len(lines))
    texts = ["\n".join(lines), "\n".join(mixed), "\n".join(lines[1:]), "\n".join([*lines, "same"]), "\n".join(lines) + " ", None, "", "\n", " "]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").orderBy("id").select(fingerprint(text_vector(F.col("text")))).collect()]
    assert got[0] == got[1] and got[5] == got[6]
    assert len(set(got)) == len(texts) - 2
    assert all(re.fullmatch("[0-9A-F]{465}", x) for x in got)


def test_insertion_and_deletion(spark):
    rows = [("\n".join(made_up(n)), "\n".join(made_up(m))) for n, m in ((1, 1), (5, 30), (300, 2))] + [("", "x"), ("x", "")]
    one, two = text_vector(F.col("a")), text_vector(F.col("b"))
    both = text_vector(F.concat("a", F.lit("\n"), "b"))
    for r in spark.createDataFrame(rows, "a string, b string").select(added(one, two) == both, removed(both, two) == one, removed(both, one) == two).collect():
        assert tuple(r) == (True, True, True)


def test_likeness_estimates_the_common_share(spark):
    base, pairs = made_up(200), []
    for kept in (0, 20, 100, 180, 200):
        for _ in range(8):
            pairs.append(("\n".join(base), "\n".join(random.sample(base, kept) + made_up(200 - kept))))
    pairs += [("a", "a"), ("", None), ("a\n" * 100, "b\n" * 100 + "c")]
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": text_vector(F.col("a")), "y": text_vector(F.col("b"))})
    for r in df.withColumn("near", likeness(balances(F.col("x")), balances(F.col("y")))).collect():
        one, two = parts(r["a"] or ""), parts(r["b"] or "")
        true = (one & two).total() / (one | two).total()
        assert abs(r["near"] - true) < 0.25 and (true < 1 or r["near"] == 1)


def test_counters_that_run_over(spark):
    """A text of more parts than a counter holds keeps its likeness."""
    df = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: i.cast("string")), "\n").alias("a"))
    df = df.withColumn("b", F.concat("a", F.lit("\nmore")))
    df = df.select(*(balances(text_vector(F.col(c))).alias(c) for c in "ab"))
    assert df.select(likeness(F.col("a"), F.col("b"))).first()[0] > 0.99
