"""Remove passages that stand verbatim in an earlier place, byte by byte.

Sorting the suffixes at every byte of a large corpus isn't affordable, so suffixes are sorted only where a
passage may repeat. In every string of the wanted length one short sample is marked by its content alone: the one
with the lowest polynomial hash. Equal passages mark equal samples, so only samples that occur more than once matter.
The strings around these are compared by rolling polynomial hashes: those of equal offset to their
sample are sorted, and each but the first of equal ones has an earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.text import BASE, GROUP, INVERSE, grouped, mix, powers
from lapsewise.session import stage

LENGTH = 100  # bytes
SAMPLE = 32  # bytes
OFFSETS = LENGTH - SAMPLE + 1  # places of a sample in a string
COMMON = 4096  # a sample with more than 1/4096 of all occurrences is common; there can be no more such samples
CORE = 8  # offsets that occurrences of common samples are compared at together
MAX_BITS = 1 << 28
TASK_ROWS = 250_000
SLICE = 20_000  # samples whose surroundings are held at once; in a run of one character every byte is a sample

_random = np.random.default_rng(17)
VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = np.uint64((1 << 31) - 1)
COLUMNS = ["key", "doc_id", "text_key", "place", "low", "high", "before", "after", "around"]
SCHEMA = "key long, doc_id long, text_key long, place long, low long, high long, before long, after long, around binary"


def samples(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the samples of texts that lie in ``data`` between ``offsets``, for some strings at a time."""
    last = -1
    for start in range(0, len(data) - LENGTH + 1, GROUP):
        places, hashes = marked(data[start:start + GROUP + LENGTH - 1], offsets[1:-1] - start)
        places += start
        new = places > last  # the last sample of a part may be the first of the next
        if new.any():
            last = places[-1]
            yield places[new], hashes[new]


def marked(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the samples of all strings in ``data`` but those that reach over one of ``ends``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[SAMPLE:] - sums[:-SAMPLE]) * powers(INVERSE, len(data) + 1)[:len(data) - SAMPLE + 1])
    lowest = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first wins
    reach = 1
    while 2 * reach <= OFFSETS:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:len(lowest) - (OFFSETS - reach)], lowest[OFFSETS - reach:])
    inside = np.ones(len(lowest), bool)
    for end in ends:
        inside[max(0, end - LENGTH + 1):max(0, end)] = False
    lowest = lowest[inside]
    places = (lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])] & PLACE).astype(np.int64) if len(lowest) else np.zeros(0, np.int64)
    return places, hashes[places]


def earlier_copies(around: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest and largest offset at which the string around each sample has an earlier copy, and whether one has none.

    ``around`` holds, for each sample, the bytes from ``OFFSETS - 1`` before to ``LENGTH`` after its start.
    """
    order = np.lexsort((rows["place"], rows["text_key"], rows["doc_id"]))
    around, (doc, text, place, low, high, before, after) = around[order], (rows[c][order] for c in COLUMNS[1:8])
    n = len(order)
    least, most, left = np.full(n, OFFSETS), np.full(n, -1), np.zeros(n, bool)
    base, last = np.uint64(BASE), np.uint64(pow(BASE, LENGTH - 1, 2**64))
    rolling = np.zeros(n, np.uint64)
    for column in range(OFFSETS + LENGTH - 2, OFFSETS - 2, -1):
        rolling = rolling * base + VALUES[around[:, column]]
    # Where all that surrounds two samples is equal, as in a long run of one character, so are the strings at every offset.
    whole = rolling
    for column in range(OFFSETS - 2, -1, -1):
        whole = whole * base + VALUES[around[:, column]]
    full = np.flatnonzero((before >= OFFSETS - 1) & (after >= LENGTH))
    _, first, group = np.unique(mix(whole[full] + low[full].astype(np.uint64)), return_index=True, return_inverse=True)
    source = full[first[group]]
    copy = ((doc[source] != doc[full]) | (text[source] != text[full]) | (place[source] != place[full])) & (low[source] == low[full]) & (high[source] == high[full])
    for part in np.array_split(np.flatnonzero(copy), n // 100_000 + 1):
        copy[part] = (around[source[part]] == around[full[part]]).all(1)
    equal = full[copy]
    least[equal], most[equal] = low[equal], high[equal]
    unsettled = np.ones(n, bool)
    unsettled[equal] = False
    for offset in range(OFFSETS):
        if offset:
            rolling = (rolling - VALUES[around[:, OFFSETS + LENGTH - 1 - offset]] * last) * base + VALUES[around[:, OFFSETS - 1 - offset]]
        there = np.flatnonzero(unsettled & (low <= offset) & (offset <= high) & (before >= offset) & (after >= LENGTH - offset))
        if not len(there):
            continue
        _, first, group = np.unique(mix(rolling[there]), return_index=True, return_inverse=True)
        source = there[first[group]]
        # Rows that stand for one and the same place are no copies of each other; nor are hashes that met by chance.
        copy = (doc[source] != doc[there]) | (text[source] != text[there]) | (place[source] != place[there])
        suspects = np.flatnonzero(copy)
        span = slice(OFFSETS - 1 - offset, OFFSETS - 1 - offset + LENGTH)
        for start in range(0, len(suspects), 100_000):
            part = suspects[start:start + 100_000]
            copy[part] = (around[source[part], span] == around[there[part], span]).all(1)
        found = there[copy]
        least[found], most[found] = np.minimum(least[found], offset), offset
        left[there[~copy]] = True
    back = np.empty(n, np.int64)
    back[order] = np.arange(n)
    return least[back], most[back], left[back]


def as_batch(rows: dict[str, np.ndarray], around: np.ndarray | None) -> pa.RecordBatch:
    n = len(rows["key"])
    data = pa.array([b""] * n, pa.binary()) if around is None else pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer((np.arange(n + 1) * around.shape[1]).astype(np.int32).tobytes()), pa.py_buffer(np.ascontiguousarray(around).tobytes())])
    return pa.RecordBatch.from_arrays([*(pa.array(rows[c].astype(np.int64)) for c in COLUMNS[:-1]), data], names=COLUMNS)


def settled(rows: dict[str, np.ndarray], least: np.ndarray, most: np.ndarray) -> pa.RecordBatch:
    """Removed spans, from ``low`` to ``high``, as rows without bytes around them; spans of a text that meet are one."""
    hit = np.flatnonzero(most >= 0)
    hit = hit[np.lexsort((rows["place"][hit] - most[hit], rows["text_key"][hit], rows["doc_id"][hit]))]
    spans = {c: v[hit] for c, v in rows.items()}
    low, high = spans["place"] - most[hit], spans["place"] - least[hit] + LENGTH
    other = np.ones(len(hit), bool)
    other[1:] = (spans["doc_id"][1:] != spans["doc_id"][:-1]) | (spans["text_key"][1:] != spans["text_key"][:-1])
    text = np.cumsum(other) << 32
    reached = np.maximum.accumulate(high + text)
    other[1:] |= (low + text)[1:] > reached[:-1]
    starts = np.flatnonzero(other)
    spans = {c: v[starts] for c, v in spans.items()}
    spans |= {"low": low[starts], "high": (reached - text)[np.append(starts[1:], len(hit))[:len(starts)] - 1], "key": spans["doc_id"]}
    return as_batch(spans, None)


def repeated_samples(texts: DataFrame) -> DataFrame:
    """``sample, n``: samples that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in grouped(batch.column(0)):
                for _, hashes in samples(data, offsets):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["sample", "n"])

    return texts.select("text").mapInArrow(count, "sample long, n long").groupBy("sample").agg(F.sum("n").alias("n")).where("n > 1")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: what each text shares with an earlier place, as arrays of ``low, high``; spans may overlap."""
    spark = texts.sparkSession
    repeated = stage(repeated_samples(texts), "repeated-samples")
    distinct, total = repeated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = np.array([r[0] for r in repeated.where(F.col("n") > max(TASK_ROWS // 100, total // COMMON)).select("sample").collect()], np.int64).view(np.uint64)
    # A table of bits tells most samples that occur once from the others. Its size is bounded; as it fills, more rows are compared in vain.
    bits = min(MAX_BITS, max(1 << 16, 1 << (16 * distinct).bit_length()))
    words = (repeated.select(F.expr(f"sample & {bits - 1}L").alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("set")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    sent = spark.sparkContext.broadcast((table.view(np.uint64), np.sort(common)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, text_keys, start_row = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
            for data, offsets in grouped(batch.column(2)):
                surroundings = np.lib.stride_tricks.sliding_window_view(np.pad(data, (OFFSETS - 1, LENGTH)), OFFSETS + LENGTH - 1)
                for places, hashes in samples(data, offsets):
                    seen = once_more(hashes)
                    places, hashes = places[seen], hashes[seen]
                    for start in range(0, len(places), SLICE):
                        part = places[start:start + SLICE]
                        text = np.searchsorted(offsets, part, "right") - 1
                        yield from keyed(hashes[start:start + SLICE], doc_ids[start_row + text], text_keys[start_row + text],
                                         part - offsets[text], offsets[text + 1] - part, surroundings[part])
                start_row += len(offsets) - 1

    def once_more(hashes: np.ndarray) -> np.ndarray:
        table = sent.value[0]
        bit = hashes & np.uint64(64 * len(table) - 1)
        return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

    def keyed(hashes, doc_id, text_key, place, after, around) -> Iterator[pa.RecordBatch]:
        rows = {"key": hashes.view(np.int64), "doc_id": doc_id, "text_key": text_key, "place": place, "low": np.zeros_like(place),
                "high": np.full_like(place, OFFSETS - 1), "before": np.minimum(place, OFFSETS - 1), "after": np.minimum(after, LENGTH)}
        often = np.isin(hashes, sent.value[1])
        yield as_batch({c: v[~often] for c, v in rows.items()}, around[~often])
        if often.any():
            yield from spread({c: v[often] for c, v in rows.items()}, around[often])

    def spread(rows: dict[str, np.ndarray], around: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Settle what repeats here already; send the rest by the strings' own bytes, not by the sample that all of them share."""
        least, most, left = earlier_copies(around, rows)
        yield settled(rows, least, most)
        rows, around = {c: v[left] for c, v in rows.items()}, around[left]
        for low in range(0, OFFSETS, CORE):
            high = min(low + CORE, OFFSETS) - 1
            core = np.zeros(len(around), np.uint64)
            for column in range(OFFSETS - 1 - low, OFFSETS - 1 - high + LENGTH):
                core = core * np.uint64(BASE) + VALUES[around[:, column]]
            own = (rows["before"] >= low) & (rows["after"] >= LENGTH - high)
            part = rows | {"key": mix(core + np.uint64(low)).view(np.int64), "low": np.full(len(core), low), "high": np.full(len(core), high)}
            yield as_batch({c: v[own] for c, v in part.items()}, around[own])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            done = np.diff(np.frombuffer(batch.column("around").buffers()[1], np.int32)[batch.column("around").offset:][:batch.num_rows + 1]) == 0
            yield batch.filter(pa.array(done)).select(["doc_id", "text_key", "low", "high"])
            waiting.append(batch.filter(pa.array(~done)))
        if sum(b.num_rows for b in waiting):
            rows = pa.Table.from_batches(waiting)
            column, width = rows["around"].combine_chunks(), OFFSETS + LENGTH - 1
            start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
            around = np.frombuffer(column.buffers()[2], np.uint8)[start:start + len(column) * width].reshape(-1, width)
            rows = {c: rows[c].to_numpy() for c in COLUMNS[:-1]}
            least, most, _ = earlier_copies(around, rows)
            yield settled(rows, least, most).select(["doc_id", "text_key", "low", "high"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_ROWS)
    found = texts.select("doc_id", "text_key", "text").mapInArrow(gather, SCHEMA).repartition(tasks, "key").mapInArrow(compare, "doc_id long, text_key long, low long, high long")
    return found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) to every row of ``doc_id`` (bigint), ``text``.

    A byte goes when a string of 100 bytes that covers it also starts earlier: in a document with a smaller
    ``doc_id``, or further ahead in its own. Strings are looked up in the texts as they came in. ``kept`` holds the other bytes,
    which may cut a character in two. Null texts are empty. Rows without ``doc_id`` stay whole and are no one's
    source. Equal rows are one document. Columns that have one of the new names are replaced.

    Whole copies of a text are settled first: only the first one is searched.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    documents = documents.drop(*names).withColumn("_key", F.xxhash64("text"))
    long = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("_key").alias("text_key"), F.xxhash64(F.lit(1), "text").alias("_key_2"), "text")
    first = stage(long.groupBy("text_key", "_key_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"), "copied-texts")
    copies = stage(long.drop("text").join(first, ["text_key", "_key_2"]).where("doc_id > first").select("doc_id", "text_key").distinct(), "text-copies")
    spans = repeated_spans(long.join(copies, ["doc_id", "text_key"], "left_anti"))
    whole = copies.select("doc_id", "text_key", F.array(F.struct(F.lit(0).cast("bigint").alias("low"), F.lit(1 << 40).alias("high"))).alias("spans"))
    spans = spans.union(whole).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), "spans")
    joined = documents.join(spans.hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc")) & (F.col("_key") == F.col("_text")), "left").drop("_doc", "_text", "_key")
    schema = joined.drop("spans").withColumns({n: F.lit(0).cast("bigint") for n in names[:3]} | {"kept": F.lit(b"")}).schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for data, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                data, gone, n_spans = data.as_py() or b"", 0, 0
                if spans.is_valid:
                    parts, end = [], -1
                    for low, high in sorted((s["low"], min(s["high"], len(data))) for s in spans.as_py()):
                        if low > end:
                            parts.append(data[max(end, 0):low])
                            n_spans += 1
                        gone += max(0, high - max(low, end))
                        end = max(end, high)
                    kept.append(b"".join([*parts, data[end:]]))
                else:
                    kept.append(data)
                counts.append((len(data), gone, n_spans))
            counts = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-4]), *(pa.array(c.copy()) for c in counts.T), pa.array(kept, pa.binary())], names=schema.names)

    return joined.mapInArrow(remove, schema)
