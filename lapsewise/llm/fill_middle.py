"""Fill-in-middle training texts, assembled by secondary sort.

A document is cut into a prefix, a middle and a suffix, and these are put into another order behind marks, so
that a model learns to write the middle. Texts travel as short pieces keyed by document and place in the output; each task
sorts its pieces and streams them, so no text is put together in memory. Sorted once more, by their places in the
document, the pieces give the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.streams import read_rows, write_rows

PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")  # in the order in which the parts stand in the document
PIECE = 2048  # characters
AFTER_TEXT = 1 << 60  # place of the row that closes a document

PLAN = {"form": pa.string(), "n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
PIECES = {"doc_id": pa.int64(), "text_key": pa.int64(), "place": pa.int64(), "piece": pa.string(), **PLAN}
PLAN_SCHEMA = "form string, n long, prefix_chars long, middle_chars long"
PIECES_SCHEMA = f"doc_id long, text_key long, place long, piece string, {PLAN_SCHEMA}"


def choose_form(doc_id: int | None, text: str, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[str, int, int]:
    """Form of a document, and where its prefix and its middle end; drawn from a hash of its id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if doc_id is None or not text or any(mark in text for mark in MARKS) or form % 100 >= 100 - plain_percent:
        return "plain", 0, 0
    cuts = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if order % 100 < suffix_first_percent else "psm", *cuts


def cut_text(text: str, form: str, one: int, two: int) -> Iterator[str]:
    """Pieces of the output, in its order; each part starts a piece with its mark."""
    prefix, middle, suffix = (PREFIX, 0, one), (MIDDLE, one, two), (SUFFIX, two, len(text))
    parts = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
    for mark, start, end in parts:
        yield mark + text[start:min(start + PIECE, end)]
        for at in range(start + PIECE, end, PIECE):
            yield text[at:min(at + PIECE, end)]


def output_pieces(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The fill-in-middle form of every row of ``doc_id`` (bigint), ``text``, as pieces in output order.

    So many percent of the documents stay ``plain``, and so do empty and null texts, texts that hold a mark, and rows without
    ``doc_id``. Of the others so many percent start with the suffix (``spm``), the rest with the prefix (``psm``). Columns: ``doc_id,
    text_key, place, piece``; the first piece of a document also has ``form, n, prefix_chars, middle_chars`` (null
    if plain). All pieces of a document lie in one partition, sorted. Equal rows give equal pieces side by side.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, key, text in zip(*(batch.column(i) for i in range(3))):
                    doc_id, text = doc_id.as_py(), text.as_py()
                    form, one, two = choose_form(doc_id, text, seed, plain_percent, suffix_first_percent)
                    about = (form, len(text), *((None, None) if form == "plain" else (one, two - one)))
                    for place, piece in enumerate(cut_text(text, form, one, two)):
                        yield doc_id, key.as_py(), place, piece, *about
                        about = (None,) * 4
        return write_rows(rows(), **PIECES)

    text = F.coalesce("text", F.lit(""))
    pieces = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64(text), text.alias("text")).mapInArrow(cut, PIECES_SCHEMA)
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, Iterator[tuple[int, str]]]]:
    """Plan, number of equal rows, and pieces by place of each document. Read the pieces before going on."""
    for _, rows in groupby(read_rows(batches), itemgetter(0, 1)):
        places = groupby(rows, itemgetter(2))
        first = list(next(places)[1])
        pieces = (next(same)[2:4] for _, same in places)
        yield first[0], len(first), pieces


def joined_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id, form, n, prefix_chars, middle_chars, output``: one row for each row that ``pieces`` came from."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for first, copies, rest in documents_of(batches):
                output = first[3] + "".join(piece for _, piece in rest)
                yield from [(first[0], *first[4:], output)] * copies
        return write_rows(rows(), doc_id=pa.int64(), **PLAN, output=pa.string())

    return pieces.mapInArrow(join, f"doc_id long, {PLAN_SCHEMA}, output string")


def output_and_restored_digests(pieces: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` for each row that ``pieces`` came from.

    The output is hashed as its pieces stream by. The original text is rebuilt from nothing but the output and its form: marks
    tell the parts, which are sorted back into the document's order within their partition.
    """

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for first, copies, rest in documents_of(batches):
                doc_id, key, _, piece, *about = first
                digest, part, place = hashlib.sha256(), 0, 0
                while piece is not None:
                    digest.update(piece.encode())
                    if about[0] != "plain" and piece.startswith(MARKS):
                        part, piece = MARKS.index(piece[:3]), piece[3:]
                    yield doc_id, key, (part << 40) + place, piece, *(None,) * 6
                    place, piece = next(rest, (0, None))
                yield doc_id, key, AFTER_TEXT, None, *about, copies, digest.hexdigest()
        return write_rows(rows(), **PIECES, copies=pa.int64(), output_sha256=pa.string())

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (doc_id, _), group in groupby(read_rows(batches), itemgetter(0, 1)):
                digest = hashlib.sha256()
                for *_, piece, form, n, prefix, middle, copies, output in group:
                    digest.update((piece or "").encode())
                yield from [(doc_id, n, form, prefix, middle, output, digest.hexdigest())] * copies
        return write_rows(rows(), doc_id=pa.int64(), n=pa.int64(), form=pa.string(), prefix_chars=pa.int64(), middle_chars=pa.int64(),
                          output_sha256=pa.string(), restored_sha256=pa.string())

    parts = pieces.mapInArrow(take_apart, f"{PIECES_SCHEMA}, copies long, output_sha256 string")
    return parts.sortWithinPartitions("doc_id", "text_key", "place").mapInArrow(
        put_back, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
