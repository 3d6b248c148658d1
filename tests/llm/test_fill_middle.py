import hashlib
import random

from pyspark.sql import functions as F

from lapsewise.llm.fill_middle import PIECE, joined_texts, output_and_restored_digests, output_pieces

# Made-up texts: empty, shorter than a cut, with marks, with characters of several bytes, longer than a piece.
random.seed(8)
TEXTS = [None, "", "a", "é漢🙂", "has <P> in it", "ends on <", "<S", "\n\n", *("".join(random.choice("ab é漢🙂<>PMS\n") for _ in range(n)).replace("<P>", "").replace("<M>", "")
         for n in (5, 80, PIECE, PIECE + 1, 9 * PIECE + 7)), *(f"text {i} " * i for i in range(60))]


def expected(doc_id, text):
    """Form, part lengths and output by whole strings."""
    digest = hashlib.sha256(b"1:%d" % doc_id).hexdigest()
    h1, h2, h3, h4 = (int(digest[i * 8:i * 8 + 8], 16) for i in range(4))
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_whole_strings(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)]
    rows += rows[5:9] * 2 + [(3, "another text under the same id", "old")]  # repeated rows and a repeated id
    pieces = output_pieces(spark.createDataFrame(rows, "doc_id int, text string, form string"))
    want = [(i, *expected(i, t or ""), t or "") for i, t, _ in rows]
    texts = [tuple(r) for r in joined_texts(pieces).select("doc_id", "form", "prefix_chars", "middle_chars", "output").collect()]
    assert sorted(texts, key=repr) == sorted([w[:5] for w in want], key=repr)
    got = output_and_restored_digests(pieces).collect()
    assert sorted([tuple(r) for r in got], key=repr) == sorted([(i, len(t), form, a, b, sha(out), sha(t)) for i, form, a, b, out, t in want], key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_rows_without_id_stay_plain(spark):
    pieces = output_pieces(spark.createDataFrame([(None, "some text"), (None, "some text"), (None, None)], "doc_id long, text string"))
    assert sorted(map(tuple, joined_texts(pieces).select("form", "output").collect())) == [("plain", ""), ("plain", "some text"), ("plain", "some text")]


def test_whole_table(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    got = output_and_restored_digests(output_pieces(documents))
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    assert got.select("doc_id", "restored_sha256").exceptAll(documents.select("doc_id", text)).count() == 0
    assert got.count() == documents.count()


def test_empty_table(spark):
    assert output_and_restored_digests(output_pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
