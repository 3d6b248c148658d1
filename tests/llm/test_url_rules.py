import random
from itertools import combinations

from pyspark.sql import functions as F

from lapsewise.llm.url_rules import judge_urls, mine_block_rules, url_tokens

RULES = (("allow", "org/"), ("block", "shop.org/es/"), ("block", "shop.org/es/1"), ("allow", "com/fr/"))


def test_written_rules_and_odd_urls(spark):
    cases = {
        "https://WWW.Shop.org/es/2?x=/es/1": ("www.shop.org", "/es/2", "shop.org/es/", "block"),
        "https://shop.org/es/1#a": ("shop.org", "/es/1", "shop.org/es/1", "block"),
        "http://myshop.org/es/1": ("myshop.org", "/es/1", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "x://y://z/w": ("y:", "//z/w", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, 1) for u in cases] * 2, "url string, rule int")
    mined = spark.createDataFrame([], "tokens array<string>, confidence double, key string")
    got = judge_urls(urls, "url", RULES, mined).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]], r["url"]


def test_mined_rules_match_brute_force(spark):
    # Made-up URLs: pages under /ads/ of one site are bad, other combinations are not.
    rows = [(f"http://a{i % 7}.site{i % 3}.net/{'ads' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0 and i % 3 == 1)
            for i in range(600)] + [(None, True), ("", None)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    mined = mine_block_rules(labelled, "url", "bad", min_support=0.02, min_confidence=0.8)
    assert mined.where(F.array_contains("tokens", "folder=ads") & F.array_contains("tokens", "site=site1.net")).count()
    got = {r["url"]: r["verdict"] for r in judge_urls(labelled, "url", (), mined).collect()}
    assert all(got[u] == ("block" if bad else "allow") for u, bad in rows if u)


def test_one_bad_site_in_a_large_table(spark):
    # Made-up URLs: all 60 of one site are bad, far less than a hundredth of the table.
    rows = spark.range(20_000).selectExpr("concat('http://', if(id < 60, 'bad', concat('s', id % 900)), '.net/', id) url", "id < 60 bad")
    judged = judge_urls(rows, "url", (), mine_block_rules(rows, "url", "bad"))
    assert judged.where(F.col("bad") != (F.col("verdict") == "block")).count() == 0


def test_rules_from_any_part_of_a_url(spark):
    # Made-up URLs: one inner host label, one second folder and one word of page names are bad.
    rows = [(f"http://m.{'pills' if i % 5 == 0 else f'a{i % 3}'}.shop.net/en/{'x' if i % 7 == 0 else 'y'}/{i}-{'win' if i % 11 == 0 else 'new'}-z.html",
             i % 5 == 0 or i % 7 == 0 or i % 11 == 0) for i in range(2000)]
    urls = spark.createDataFrame(rows, "url string, bad boolean")
    mined = mine_block_rules(urls, "url", "bad", min_confidence=0.9)
    assert judge_urls(urls, "url", (), mined).where(F.col("bad") != (F.col("verdict") == "block")).count() == 0


def test_rules_equal_those_of_trying_all_combinations(spark):
    random.seed(2)
    # Made-up URLs; those with five certain parts are bad.
    rows = [f"http://{random.choice('ab')}.{random.choice('cd')}.net/{random.choice('ef')}/{random.choice('gh')}/{random.choice('ij')}.{random.choice(['html', 'php'])}" for _ in range(700)]
    rows = [(u, all(x in u for x in ("//a.", ".d.", "/e/", "/g/", "/i."))) for u in rows]
    df = spark.createDataFrame(rows, "url string, bad boolean").withColumn("tokens", url_tokens(F.col("url")))
    got = {frozenset(r["tokens"]): r["confidence"] for r in mine_block_rules(df, "url", "bad", min_confidence=0.6).collect()}
    baskets = [(frozenset(r["tokens"]), r["bad"]) for r in df.collect()]
    places = {t: frozenset(i for i, (b, _) in enumerate(baskets) if t in b) for t in frozenset().union(*(b for b, _ in baskets))}
    named = [t for t in places if t == max((x for x in places if places[x] == places[t]), key=lambda x: (len(x), x))]
    usual, want = sum(bad for _, bad in baskets) / len(baskets), {}
    for size in range(1, 9):
        for combination in combinations(named, size):
            held = [bad for b, bad in baskets if b.issuperset(combination)]
            if sum(held) >= 10 and sum(held) >= 0.6 * len(held) and sum(held) - usual * len(held) >= 5 * (usual * (1 - usual) * len(held)) ** 0.5:
                want[frozenset(combination)] = sum(held) / len(held)
    assert got == want and any(len(x) == 5 for x in got) and min(len(x) for x in got if got[x] == 1) == 5


def test_tokens_that_always_come_together(spark):
    # Made-up URLs: a trap of 200 folders.
    deep = "/".join(f"f{i}" for i in range(200))
    rows = [(f"http://trap.net/{deep}/{i}", True) for i in range(20)] + [(f"http://s{i % 50}.net/{i}", False) for i in range(2000)]
    df = spark.createDataFrame(rows, "url string, bad boolean")
    mined = mine_block_rules(df, "url", "bad")
    assert 0 < mined.count() < 10
    assert judge_urls(df, "url", (), mined).where(F.col("bad") != (F.col("verdict") == "block")).count() == 0


def test_empty_tables(spark):
    urls = spark.createDataFrame([], "url string, bad boolean")
    mined = mine_block_rules(urls, "url", "bad")
    assert judge_urls(urls, "url", RULES, mined).count() == 0
