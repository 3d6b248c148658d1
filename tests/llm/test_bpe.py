import random

from tokenizers import Tokenizer

from lapsewise.llm import bpe
from lapsewise.llm.bpe import TreeEncoder, default_tokenizer, encode_texts

# Made-up texts: long strings without any white space, contractions, other scripts, special tokens.
random.seed(3)
ODD = ["", None, " \t\n", "It's we'll''ll '''s 've", "x" * 20_000, "<|endoftext|> a <|startoftext|>b" * 400,
       "".join(random.choice("abcdefgh'1éß!") for _ in range(30_000)), "H̱é Ḫ İΣΑΣ ŉ" * 1200,
       "漢字かな交じり文" * 2000, "привет мир " * 1500, "".join(chr(random.randrange(32, 0x3000)) for _ in range(9000)),
       "a b c\x1cd\x85e\x0bf " * 900, "the thing that " * 3000]


def test_equals_the_library(spark):
    library = Tokenizer.from_file(default_tokenizer())
    rows = [(i, t, "old") for i, t in enumerate(ODD)] * 2
    got = encode_texts(spark.createDataFrame(rows, "id int, text string, tokens string")).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(ODD[r["id"]] or "", add_special_tokens=False).ids
        assert r["tokens"] == ids, r["id"]
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert r["text"] == ODD[r["id"]]


def test_every_cut_joins_exactly():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = TreeEncoder(file.read())
    for _ in range(300):
        text = "".join(random.choice("ththeinganderon' é1.") for _ in range(random.randrange(2, 900)))
        cut = random.randrange(1, len(text))
        joined = encoder.join(text, cut, encoder.encode_piece(text[:cut]), encoder.encode_piece(text[cut:]))
        assert joined.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_memory_for_remembered_strings_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 20_000)
    encoder = TreeEncoder(open(default_tokenizer(), encoding="utf-8").read())
    for i in range(40):
        text = " ".join(f"w{j} é{j * i}" for j in range(30)) + " " + "漢字かな" * 500
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.cached <= 20_000 and sum(map(len, encoder.cache)) <= encoder.cached


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "text string")).count() == 0
