import os
import random

import numpy as np
import pytest

from lapsewise.llm import repeated_passages
from lapsewise.llm.repeated_passages import remove_repeated_passages


def brute_force(rows):
    """Look at every string of 100 bytes of rows with different ids, in order."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            if part in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(part)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        result[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def answers(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


@pytest.mark.parametrize("rare", [True, False])
def test_small_rows(spark, monkeypatch, rare):
    if not rare:  # every repeated sample counts as common
        monkeypatch.setattr(repeated_passages, "TASK_ROWS", 50)
        monkeypatch.setattr(repeated_passages, "COMMON", 10**9)
    random.seed(9)
    words = lambda n: " ".join(random.choice(["the", "of", "ünd", "schön", "passage", "one", "x", "漢字"]) + str(random.randrange(50)) for _ in range(n))
    shared = [words(n) for n in (14, 15, 16, 17, 18, 30, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "b" * 5000, "abcd" * 400, "c" * 99 + "d" + "c" * 99, shared[7], shared[7][50:900]]
    for _ in range(60):
        texts.append("".join(words(random.randrange(40)) + random.choice(shared) for _ in range(random.randrange(1, 5))) + words(5))
    texts += [texts[20]] * 5 + [shared[6]] * 30 + [str(i) + shared[5] + str(i) for i in range(40)]
    rows = list(enumerate(texts, -3))
    random.shuffle(rows)
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, kept string")
    assert answers(remove_repeated_passages(docs)) == brute_force(rows)


def test_long_text_in_parts():
    random.seed(4)
    data = np.frombuffer(b"".join(random.choice([b"-" * 300, random.randbytes(200), b"ab" * 90]) for _ in range(6000)), np.uint8)
    assert len(data) > 2 * repeated_passages.GROUP
    places, hashes = (np.concatenate(x) for x in zip(*repeated_passages.samples(data, np.array([0, len(data)]))))
    at_once = repeated_passages.marked(data, np.zeros(0, int))
    assert (places == at_once[0]).all() and (hashes == at_once[1]).all()


def test_long_run_of_one_character(spark):
    docs = spark.createDataFrame([(1, "-" * 1_200_000), (2, "x" + "-" * 150)], "doc_id long, text string")
    assert answers(remove_repeated_passages(docs)) == {1: (1_200_000, 1_199_999, 1, b"-"), 2: (151, 150, 1, b"x")}


def test_whole_table(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    assert answers(remove_repeated_passages(docs)) == brute_force([tuple(r) for r in docs.collect()])


def test_rows_without_or_with_equal_ids(spark):
    text = "".join(map(str, range(100)))
    rows = [(None, text), (4, text), (4, text), (5, "new" + text), (5, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == [("4", 0), ("4", 0), ("5", 0), ("5", 190), ("None", 0)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
