import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from lapsewise.llm.conversations import CUT_OFF, INITIALS, MUST_GO, audit, audit_of, repair_report, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")


def best_by_trying_all(codes):
    """Cheapest cost and its alphabetically first audit, by trying every edit of every turn with up to two insertions before it."""
    best = (10**9, "")
    ways = [[i + x for i in ("", "I", "II") for x in "DKR"] for _ in codes] + [["", "I", "II"]]
    for choice in product(*ways):
        letters, roles, cost, turns = "".join(choice), "", 0, iter(codes)
        for letter in letters:
            code = 0 if letter == "I" else next(turns)
            if letter == "D":
                cost += 2
                continue
            free = "a" if roles.endswith("u") else "u"
            roles += (INITIALS + "?")[code % 4] if letter == "K" else free
            cost += {"I": 5, "K": 0, "R": 1}[letter] + 5 * (CUT_OFF <= code < MUST_GO) + 10**6 * (code >= MUST_GO)
        if GOOD.fullmatch(roles):
            best = min(best, (cost, letters))
    return best


def test_audit_is_the_first_of_the_cheapest():
    random.seed(4)
    short = [c for n in range(3) for c in product(range(12), repeat=n)]
    for codes in random.sample(short, 60) + [[random.choice((0, 1, 1, 2, 2, 3, 5, 6, 9)) for _ in range(4)] for _ in range(25)]:
        assert audit_of(bytes(codes)) == best_by_trying_all(codes)[1], codes


def test_long_conversation():
    codes = bytes(random.choice((1, 2)) for _ in range(50_000))
    letters = audit_of(codes)
    assert len(letters.replace("I", "")) == len(codes)
    assert audit_of(bytes([1, 2] * 40_000)) == "K" * 80_000


def sha(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_report(spark):
    # Made-up conversations.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 5, "user", "A."), (2, 7, "user", "A."), (2, 7, "assistant", "Yes "), (2, None, "user", " \t"), (2, 9, "user", "So!\n"), (2, 10, "assistant", "B."),
            (3, 1, None, "Who?"), (3, 2, "tool", "Me."), (4, None, "user", None), (5, 3, "user", "Q."), (5, 3, "user", "Q."), (None, 1, "user", "Q.")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("audit", F.lit(1))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi?", "assistant:Hello."))
    # In order: a blank turn, A., an unfinished Yes, A. again, So!, B.
    assert got[2] == (2, 1, 1, 1, 2, 8, "DDDDKK", sha("user:So!\n", "assistant:B."))
    assert got[3] == (0, 0, 0, 0, 1, 2, "RR", sha("user:Who?", "assistant:Me."))
    assert got[4] == (0, 1, 0, 0, 0, 2, "D", sha())
    assert got[5] == (0, 0, 1, 0, 1, 4, "DD", sha())
    assert got[None][:6] == (0, 0, 0, 0, 0, 2)


def test_repaired_turns_alternate(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    report = repair_report(turns).withColumnRenamed("conv_id", "id")
    whole = (repaired_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("t"))
             .select("conv_id", F.array_join(F.transform("t", lambda t: F.substring(t.role, 1, 1)), "").alias("roles"),
                     F.sha2(F.array_join(F.transform("t", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n"), 256).alias("digest")))
    joined = report.join(whole, report["id"].eqNullSafe(whole["conv_id"]), "left").collect()
    assert len(joined) == turns.select("conv_id").distinct().count()
    for r in joined:
        assert GOOD.fullmatch(r["roles"] or "") and r["repaired_sha256"] == (r["digest"] or sha())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == 0 and repaired_turns(empty).count() == 0
