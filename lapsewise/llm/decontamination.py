"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item in a long document has next to no Jaccard similarity with it. So items are
partitioned by size, and each size is compared with stretches of the documents that are at most four
times as long: an item that is contained there has a similarity of at least 0.19, and
shares one of 64 MinHash values with all but one stretch in 10^6. Each candidate is then
checked by the exact share of its shingles that the document holds.

Items too short for a shingle, and those in scripts without spaces, are searched as a whole: word by word or
character by character.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.text import IS_WORD, SEQUENCE, grouped, set_hashes, shingle_hashes, span_hashes, word_edges
from lapsewise.session import stage

FUNCTIONS = 64
BLOCK = 16  # shingles; the shortest stretch has two blocks
ITEMS = 50_000  # items that are broadcast at once; more are searched in as many passes over the documents
ITEM_BYTES = 64_000_000  # and their shingle hashes at most, in bytes

ANCHOR = 8  # words or characters at the start of a whole item by which it is looked up
CHANCE = 16  # bytes; a shorter item may stand in a text by chance
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_random = np.random.default_rng(31)
XOR = _random.integers(0, 2**32, FUNCTIONS, dtype=np.uint32)
FACTOR = _random.integers(0, 2**31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class ItemIndex:
    """MinHash values of items, by size class: class ``k`` has up to ``16 * 2^k`` shingles.

    Items of up to half a block are too small for that; each of their shingles is a candidate's sign.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.tiny: dict[int, list[int]] = defaultdict(list)
        classes: dict[int, list[int]] = defaultdict(list)
        for number, (_, hashes) in enumerate(items):
            if len(hashes) <= BLOCK // 2:
                for value in hashes.tolist():
                    self.tiny[value].append(number)
            else:
                classes[max(0, int(np.ceil(np.log2(len(hashes) / BLOCK))))].append(number)
        self.tiny_values = np.array(sorted(self.tiny), np.uint64)
        self.classes = {}
        for size, numbers in sorted(classes.items()):
            high = [(items[n][1] >> np.uint64(32)).astype(np.uint32) for n in numbers]
            values = np.array([((h[:, None] ^ XOR) * FACTOR).min(0) for h in high])
            mask = np.uint32((1 << max(16, len(numbers).bit_length() + 6)) - 1)
            seen = np.zeros((FUNCTIONS, (int(mask) + 1) // 8), np.uint8)  # a bit for each slot
            slots = values & mask
            np.bitwise_or.at(seen, (np.arange(FUNCTIONS), slots >> 3), np.uint8(1) << (slots & 7).astype(np.uint8))
            order = values.argsort(0)
            self.classes[size] = (mask, seen, np.take_along_axis(values, order, 0), np.array(numbers)[order])

    def candidates(self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a sign; the texts' shingles lie from ``starts`` to ``ends``."""
        found: set[tuple[int, int]] = set()
        if len(self.tiny_values):
            at = np.minimum(np.searchsorted(self.tiny_values, shingles), len(self.tiny_values) - 1)
            for place in np.flatnonzero(self.tiny_values[at] == shingles):
                text = int(np.searchsorted(starts, place, "right")) - 1
                if place < ends[text]:
                    found.update((text, item) for item in self.tiny[int(shingles[place])])
        n_blocks = -(-(ends - starts) // BLOCK)
        first = np.cumsum(n_blocks) - n_blocks
        text = np.repeat(np.arange(len(starts)), n_blocks)
        if not len(text) or not self.classes:
            return found
        number = np.arange(len(text)) - first[text]
        last = (first + n_blocks - 1)[text]
        # Column j holds shingle j of every block; the last block of a text repeats its last shingle.
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        columns = [high[np.minimum(starts[text] + number * BLOCK + j, ends[text] - 1)] for j in range(BLOCK)]
        places = np.arange(len(text))
        chosen = {size: np.flatnonzero(number % (1 << size) == 0) for size in self.classes}
        for f in range(FUNCTIONS):
            least = (columns[0] ^ XOR[f]) * FACTOR[f]
            for column in columns[1:]:
                np.minimum(least, (column ^ XOR[f]) * FACTOR[f], out=least)
            for size in range(max(self.classes) + 1):
                least = np.minimum(least, least[np.minimum(places + (1 << size), last)])  # now over 2^(size + 1) blocks
                if size not in self.classes:
                    continue
                mask, seen, values, numbers = self.classes[size]
                own = least[chosen[size]]
                slots = own & mask
                for hit in np.flatnonzero(seen[f][slots >> 3] >> (slots & 7).astype(np.uint8) & 1):
                    a, b = np.searchsorted(values[:, f], own[hit], "left"), np.searchsorted(values[:, f], own[hit], "right")
                    found.update((int(text[chosen[size][hit]]), int(item)) for item in numbers[a:b, f])
        return found


def item_blocks(items: DataFrame, words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Ids and shingle sets of the items, so many at a time that they can be broadcast."""
    block, size = [], 0
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    for item_id, text in rows:
        if len(text.split()) < words:
            continue
        block.append((item_id, next(set_hashes(pa.array([text]), words))))
        size += block[-1][1].nbytes
        if len(block) == ITEMS or size > ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_leaks(documents: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add ``leaks`` to every row: items (``item_id, text``) of whose shingles its text holds so many percent.

    ``leaks`` is an array of ``item_id, share``, ordered by item and without repeats; empty for clean, empty and null
    texts. Items of fewer words than a shingle are left to ``find_whole_items``. A column
    named ``leaks`` is replaced.
    """
    documents = documents.withColumn("leaks", F.array().cast("array<struct<item_id: bigint, share: double>>"))
    schema = documents.schema
    for number, block in enumerate(item_blocks(items, words)):
        if number:
            documents = stage(documents, "searched")
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(block))
        documents = documents.mapInArrow(search(index, words, percent), schema)
    return documents


def search(index, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = batch.column("leaks").to_pylist()
            row = 0
            for _, shingles, first in shingle_hashes(batch.column("text"), words):
                starts, ends = first[:-1], np.maximum(first[:-1], first[1:] - words + 1)
                by_text = defaultdict(list)
                for text, item in index.value.candidates(shingles, starts, ends):
                    by_text[text].append(item)
                for text, numbers in by_text.items():
                    held = np.unique(shingles[starts[text]:ends[text]])
                    for item_id, hashes in (index.value.items[n] for n in numbers):
                        share = np.isin(hashes, held, assume_unique=True).sum() / len(hashes)
                        if 100 * share >= percent - 1e-9:
                            leaks[row + text].append({"item_id": item_id, "share": float(share)})
                row += len(starts)
            best = [{x["item_id"]: x for x in sorted(row, key=lambda x: x["share"])} for row in leaks]
            column = pa.array([[row[k] for k in sorted(row)] for row in best], batch.schema.field("leaks").type)
            yield batch.set_column(batch.schema.get_field_index("leaks"), batch.schema.field("leaks"), column)

    return run


def unit_hashes(data: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation, or of all characters but white space, and each text's first one."""
    if kind == "words":
        starts, ends, first = word_edges(data, offsets, IS_LETTER)
    else:
        starts = np.flatnonzero(IS_WORD[data] & ((data & 0xC0) != 0x80))
        lead = data[starts]
        ends = starts + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        first = np.searchsorted(starts, offsets)
    return span_hashes(data, starts, ends)[0], first


def anchor_hashes(units: np.ndarray, length: int) -> np.ndarray:
    sums = np.zeros(max(0, len(units) - length + 1), np.uint64)
    for place in range(length):
        sums += units[place:place + len(sums)] * SEQUENCE[place]
    return sums


def whole_items(items: DataFrame, words: int) -> Iterator[dict]:
    """Items that are searched as a whole, by kind, length of the anchor and its hash; so many at a time that they can be broadcast."""
    block, size = {}, 0
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    for item_id, text in rows:
        unspaced = 2 * len(UNSPACED.findall(text)) > sum(map(str.isalpha, text))
        if not text.split() or len(text.split()) >= words and not unspaced:
            continue
        data = np.frombuffer(text.encode(), np.uint8)
        kind = "characters" if unspaced or not IS_LETTER[data].any() else "words"
        units, _ = unit_hashes(data, np.array([0, len(data)]), kind)
        if not len(units):
            continue
        length = min(ANCHOR, len(units))
        value = int(anchor_hashes(units[:length], length)[0])
        block.setdefault((kind, length), {}).setdefault(value, []).append((item_id, units, "chance" if len(data) < CHANCE else kind))
        size += units.nbytes + ITEM_BYTES // ITEMS
        if size > ITEM_BYTES:
            yield block
            block, size = {}, 0
    if block:
        yield block


def find_whole_items(documents: DataFrame, items: DataFrame, words: int = 5) -> DataFrame:
    """Add ``whole`` to every row: the items that ``find_leaks`` can't search and that its text holds from end to end.

    These are items of fewer than so many words, and all in scripts without spaces. ``whole`` is an array of ``item_id, kind``,
    ordered by item and without repeats. ``kind`` is ``words``, ``characters``, or ``chance`` for items so short that
    they stand in many texts anyway. A column named ``whole`` is replaced.
    """
    documents = documents.withColumn("whole", F.array().cast("array<struct<item_id: bigint, kind: string>>"))
    schema = documents.schema
    for number, block in enumerate(whole_items(items, words)):
        if number:
            documents = stage(documents, "searched")
        documents = documents.mapInArrow(search_whole(documents.sparkSession.sparkContext.broadcast(block)), schema)
    return documents


def search_whole(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field = batch.schema.field("whole")
            found = [{x["item_id"]: x["kind"] for x in row} for row in batch.column("whole").to_pylist()]
            row = 0
            for data, offsets in grouped(batch.column("text")):
                for kind in {kind for kind, _ in index.value}:
                    units, first = unit_hashes(data, offsets, kind)
                    for length, known in ((n, x) for (k, n), x in index.value.items() if k == kind):
                        sums, values = anchor_hashes(units, length), np.array(sorted(known), np.uint64)
                        places = np.flatnonzero(values[np.minimum(np.searchsorted(values, sums), len(values) - 1)] == sums)
                        texts = np.searchsorted(first, places, "right") - 1
                        within = places + length <= first[texts + 1]
                        places, texts = places[within], texts[within]
                        if length < ANCHOR:  # the anchor is the whole item, so one place in a text is enough
                            _, once = np.unique(np.stack([texts.astype(np.uint64), sums[places]]), axis=1, return_index=True)
                            places, texts = places[once], texts[once]
                        for place, text in zip(places.tolist(), texts.tolist()):
                            for item_id, item, label in known[int(sums[place])]:
                                if place + len(item) <= first[text + 1] and np.array_equal(units[place:place + len(item)], item):
                                    found[row + text][item_id] = label
                row += len(offsets) - 1
            column = pa.array([[{"item_id": k, "kind": x[k]} for k in sorted(x)] for x in found], field.type)
            yield batch.set_column(batch.schema.get_field_index("whole"), field, column)

    return run
