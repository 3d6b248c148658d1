"""Byte-pair encoding of whole texts by tree concatenation, and decoding.

A long text is halved until its pieces are short. The pieces are encoded independently; then
a window around each join is encoded again and grown until it agrees with both sides. A token
sequence is the encoding of its text when every two neighbours are, and the tokens that the
window shares with either side make each neighbouring pair one that a real encoding holds.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE = 4096  # characters that are encoded in one go
CACHE_BYTES = 64_000_000  # memory for the strings between white space that a worker remembers, with their tokens
REMEMBERED = 64  # bytes; longer strings, as in scripts without spaces, hardly come again
ENTRY = 200  # bytes that Python needs for an entry, besides its content
ROWS_TEXT = 4_000_000  # bytes of text in one outgoing Arrow batch
WORD_END = "</w>"


class TreeEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` for vocabularies with word ends.

    Such tokenizers drop white space, so strings between ASCII white space are encoded apart
    and remembered.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if json.loads(spec)["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("the tokenizer must mark word ends with </w>")
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        size = max([*self.tokenizer.get_vocab(with_added_tokens=True).values()]) + 1
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        # One character stands for one byte in this vocabulary, except in special tokens.
        self.n_bytes = np.array([len(special[i].encode()) if i in special else len(name.removesuffix(WORD_END))
                                 for i, name in enumerate(self.names)])
        self.cache: dict[bytes, bytes] = {}
        self.cached = 0  # bytes

    def encode_piece(self, text: str) -> np.ndarray:
        strings = text.encode().split()
        new = [s for s in set(strings) if s not in self.cache]
        if not new:
            return np.frombuffer(b"".join(map(self.cache.__getitem__, strings)), dtype=np.int32)
        found = self.tokenizer.encode_batch_fast([s.decode() for s in new], add_special_tokens=False)
        self.cache.update((s, np.array(e.ids, dtype=np.int32).tobytes()) for s, e in zip(new, found))
        ids = b"".join(map(self.cache.__getitem__, strings))
        for s in new:
            if len(s) > REMEMBERED:
                del self.cache[s]
            else:
                self.cached += ENTRY + len(s) + len(self.cache[s])
        if self.cached > CACHE_BYTES:
            self.cache.clear()
            self.cached = 0
        return np.frombuffer(ids, dtype=np.int32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= PIECE:
            return self.encode_piece(text)
        cut = len(text) // 2
        while cut < len(text) and "̀" <= text[cut] <= "῿":  # marks and letters that may join what precedes
            cut += 1
        if cut == len(text):
            return self.encode_piece(text)
        return self.join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text`` from those of its parts before and after ``cut``."""
        reach = 64
        while True:
            start, end = max(cut - reach, 0), min(cut + reach, len(text))
            window = self.encode_piece(text[start:end])
            if start == 0 and end == len(text):
                return window
            # Places are counted in encoded bytes from the cut.
            first = -int(self.n_bytes[self.encode_piece(text[start:cut])].sum())
            places = first + np.cumsum(self.n_bytes[window]) - self.n_bytes[window]
            tail, head = left[-8 * reach:], right[:8 * reach]
            tail_places = np.cumsum(self.n_bytes[tail]) - self.n_bytes[tail] - self.n_bytes[tail].sum()
            head_places = np.cumsum(self.n_bytes[head]) - self.n_bytes[head]
            a = (0, 0) if start == 0 else self.agreement(tail, tail_places, window, places, 0)
            b = (len(head), len(window)) if end == len(text) else self.agreement(head, head_places, window, places, -1)
            if a and b and a[1] <= b[1]:
                kept = left[:len(left) - len(tail) + a[0]] if start else left[:0]
                rest = right[b[0]:] if end < len(text) else right[:0]
                return np.concatenate([kept, window[a[1]:b[1]], rest])
            reach *= 2

    @staticmethod
    def agreement(side: np.ndarray, side_places: np.ndarray, window: np.ndarray, places: np.ndarray,
                  which: int) -> tuple[int, int] | None:
        """Indexes in ``side`` and ``window`` of the second of two neighbouring tokens that both hold in one place."""
        _, i, j = np.intersect1d(side_places * (1 << 20) + side, places * (1 << 20) + window,
                                 assume_unique=True, return_indices=True)
        pairs = np.flatnonzero((np.diff(i) == 1) & (np.diff(j) == 1))
        return (int(i[pairs[which] + 1]), int(j[pairs[which] + 1])) if len(pairs) else None

    def decode(self, ids: np.ndarray) -> str:
        """What ``Tokenizer.decode(ids, skip_special_tokens=False)`` returns."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


_encoders: dict[int, TreeEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(df: DataFrame, text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Add ``tokens`` (array of ids) and ``decoded`` (their text) to every row.

    Null and empty texts have no tokens and decode to an empty string. Rows are never merged or
    dropped; columns that already have one of the two names are replaced. The tokenizer file is
    read here and sent to the executors, which need no copy of it.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).drop("tokens", "decoded")
    schema = df.drop("_text").withColumns({"tokens": F.array().cast("array<int>"), "decoded": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(spec.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = TreeEncoder(spec.value)
        encoder = _encoders[key]
        for batch in batches:
            texts, others = batch.column("_text"), batch.drop_columns(["_text"])
            start, size, ids, decoded = 0, 0, [], []
            for row in range(len(texts)):
                value = texts[row].as_py()
                ids.append(encoder.encode(value))
                decoded.append(encoder.decode(ids[-1]))
                size += len(value)
                if size > ROWS_TEXT or row == len(texts) - 1:
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                    tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))
                    part = others.slice(start, row + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, tokens, pa.array(decoded, pa.string())],
                                                     names=[*part.schema.names, "tokens", "decoded"])
                    start, size, ids, decoded = row + 1, 0, [], []

    return df.mapInArrow(run, schema)
