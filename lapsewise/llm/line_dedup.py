"""Drop lines that an earlier document already holds.

Documents never join on lines. Line hashes are dealt to shards; each shard builds a minimal
perfect hash over its repeated lines, which numbers them without gaps, and keeps fingerprints,
document counts and first owners in plain arrays. Documents' hashes probe those arrays. The few
lines that are in a large share of all documents are indexed once for every task instead, so no
shard receives more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import stage

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 10
COMMON_KEYS = 4096  # a line in more than 1/4096 of all line entries is common; there can be no more such lines
SHARD_ENTRIES = 2_000_000  # line entries that one shard's task reads at most, on average


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """16-byte hash of a line without outer blanks and in ASCII lower case; None if it is too short to matter."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineIndex:
    """Minimal perfect hash of 128-bit keys, given as two uint64 arrays without repeats, and arrays by its numbers.

    Level by level, each key that alone hits a slot of a bit table takes it; the others go on to
    the next table. A key's number is the count of taken slots before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray, owners: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = np.arange(len(high)), 0
        numbers = np.zeros(len(high), np.int64)
        while len(left):
            slots = self.slot(high[left], low[left], len(self.tables), 2 * len(left))
            taken = np.bincount(slots, minlength=2 * len(left)) == 1
            ranks = before + np.cumsum(taken) - taken
            alone = taken[slots]
            numbers[left[alone]] = ranks[slots[alone]]
            self.tables.append((taken, ranks.astype(np.int32)))
            before, left = before + int(alone.sum()), left[~alone]
        self.fingerprints, self.counts, self.owners = (np.zeros(len(high), x.dtype) for x in (low, counts, owners))
        self.fingerprints[numbers], self.counts[numbers], self.owners[numbers] = low, counts, owners

    @staticmethod
    def slot(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ (low * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Number of each key, or -1 where the fingerprint shows that it isn't in the index."""
        numbers, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level, (taken, ranks) in enumerate(self.tables):
            slots = self.slot(high[left], low[left], level, len(taken))
            here = taken[slots]
            found, rank = left[here], ranks[slots[here]]
            numbers[found] = np.where(self.fingerprints[rank] == low[found], rank, -1)
            left = left[~here]
        return numbers


def unsigned(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64) if isinstance(column, pa.Array) else column.to_numpy().view(np.uint64)


def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and distinct line of it that is long enough."""
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch.column(0).to_numpy(), batch.column(1).cast(pa.binary()).to_pylist()):
            own = {line_key(line) for line in text.split(b"\n")} - {None}
            ids.append(np.full(len(own), doc_id, np.int64))
            keys.extend(own)
        pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int64)),
                                          pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["doc_id", "high", "low"])


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines that at least two documents hold: ``high, low, n, owner``."""
    return (lines.groupBy("high", "low")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
            .where("owner < last").drop("last"))


def lines_to_drop(documents: DataFrame) -> DataFrame:
    """``doc_id, dropped``: the ``low`` hashes of the lines that each document loses."""
    spark = documents.sparkSession
    lines = stage(documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
                  .mapInArrow(hash_lines, "doc_id long, high long, low long"), "line-hashes")
    repeated = stage(repeated_lines(lines), "repeated-lines")
    n_entries = lines.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_entries // SHARD_ENTRIES)
    limit = n_entries // COMMON_KEYS
    common = repeated.where(F.col("n") > limit).toPandas()  # at most COMMON_KEYS rows
    index = spark.sparkContext.broadcast(LineIndex(
        common["high"].to_numpy(np.int64).view(np.uint64), common["low"].to_numpy(np.int64).view(np.uint64),
        common["n"].to_numpy(np.int64), common["owner"].to_numpy(np.int64)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle common lines at once; deal the others to their shards."""
        for batch in batches:
            doc_id, high, low = batch.column(0).to_numpy(), unsigned(batch.column(1)), unsigned(batch.column(2))
            number = index.value.find(high, low)
            owner = index.value.owners[number] if len(index.value.owners) else doc_id
            settled = number >= 0
            keep = ~settled | (owner != doc_id)
            shard = np.where(settled, doc_id.astype(np.uint64), high) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (shard.astype(np.int32), doc_id, high.view(np.int64), low.view(np.int64), settled)],
                names=["shard", "doc_id", "high", "low", "settled"])

    def probe(entries: pa.Table, indexed: pa.Table) -> pa.Table:
        doc_id, low = entries["doc_id"].to_numpy(), unsigned(entries["low"])
        drop = entries["settled"].to_numpy().astype(bool)
        if indexed.num_rows:
            own = LineIndex(unsigned(indexed["high"]), unsigned(indexed["low"]), indexed["n"].to_numpy(), indexed["owner"].to_numpy())
            number = own.find(unsigned(entries["high"]), low)
            drop = drop | ((number >= 0) & (own.owners[number] != doc_id))
        return pa.table({"doc_id": doc_id[drop], "low": low[drop].view(np.int64)})

    entries = lines.mapInArrow(route, "shard int, doc_id long, high long, low long, settled boolean")
    # The same shard as in route(): unsigned remainder of the high half.
    half = F.shiftrightunsigned("high", 1)
    remainder = F.pmod(F.pmod(half, F.lit(shards)) * 2 + F.col("high").bitwiseAND(1), F.lit(shards)).cast("int")
    indexed = repeated.where(F.col("n") <= limit).withColumn("shard", remainder)
    return (entries.groupBy("shard").cogroup(indexed.groupBy("shard")).applyInArrow(probe, "doc_id long, low long")
            .groupBy("doc_id").agg(F.collect_set("low").alias("dropped")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by its lines that no document with a smaller ``doc_id`` holds; add ``n_lines`` and ``n_dropped``.

    Lines are compared without outer blanks and in ASCII lower case, and only from ten characters
    on. Null texts stay null and count as one empty line. Rows without ``doc_id`` stay as
    they are; rows that share one count as one document, so they don't drop each other's lines.
    Columns named ``n_lines`` or ``n_dropped`` are replaced, all others are kept.
    """
    documents = documents.drop("n_lines", "n_dropped")
    drops = lines_to_drop(documents).withColumnRenamed("doc_id", "_owner")
    joined = documents.join(drops.hint("shuffle_hash"), F.col("doc_id") == F.col("_owner"), "left").drop("_owner")
    schema = documents.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("dropped").to_pylist()):
                n_lines.append((text or b"").count(b"\n") + 1)
                if dropped:
                    gone = {x.to_bytes(8, "little", signed=True) for x in dropped}
                    kept = [line for line in text.split(b"\n") if (key := line_key(line)) is None or key[8:] not in gone]
                    n_dropped.append(n_lines[-1] - len(kept))
                    text = b"\n".join(kept)
                else:
                    n_dropped.append(0)
                texts.append(text)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else batch.column(f.name) for f in schema], names=schema.names)

    return joined.mapInArrow(rebuild, schema)
