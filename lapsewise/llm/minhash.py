"""Near-duplicate documents by min-max hashing of word shingles.

Each hash function gives two signature values, the smallest and the largest hash of a set, which
halves the hashing for the same number of values. Documents that agree in a band of values are
candidates; a link counts only when the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.text import set_hashes
from lapsewise.session import stage

FUNCTIONS = 90  # hash functions; twice as many signature values
BAND = 5  # values in a band: sets with a similarity of 0.8 share none of the 36 bands once in 10^6 times
GROUP_ROWS = 2000  # documents that one task compares with each other, or with as many others
SLACK = 0.14  # sketches may underrate a similarity by so much; four standard deviations at 0.8

_random = np.random.default_rng(20)
XOR = _random.integers(0, 2**32, (FUNCTIONS, 1), dtype=np.uint32)
FACTOR = _random.integers(0, 2**31, (FUNCTIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = _random.integers(0, 2**62, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each hash function over a set of 64-bit hashes."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(FUNCTIONS, 2**32 - 1, np.uint32), np.zeros(FUNCTIONS, np.uint32)
    for start in range(0, len(low), 2048):  # in pieces that fit the processor's cache
        values = (low[None, start:start + 2048] ^ XOR) * FACTOR
        np.minimum(least, values.min(1), out=least)
        np.maximum(most, values.max(1), out=most)
    return np.stack([least, most], 1).ravel()


def sign(words: int):
    """Rows of signatures for Arrow batches of ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for hashes in set_hashes(batch.column(1), words):
                sizes.append(len(hashes))
                # The set itself, in two independent 64-bit sums over its sorted members.
                mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
                digests.append((hashes.sum(dtype=np.uint64), (mixed * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64)))
                values = signature(hashes)
                rows = values.reshape(-1, BAND).astype(np.uint64)
                keys = (rows * MIX).sum(1, dtype=np.uint64) * np.uint64(0x94D049BB133111EB)
                bands.append((keys ^ (keys >> np.uint64(31))) + np.arange(len(rows), dtype=np.uint64))
                bits = np.zeros(384, np.uint8)
                mixed = values * np.uint32(0x85EBCA6B)
                bits[:len(values)], bits[192:192 + len(values)] = mixed >> np.uint32(31), (mixed >> np.uint32(30)) & np.uint32(1)
                sketches.append(np.packbits(bits).view(np.int64))
            n, width = len(sizes), 2 * FUNCTIONS // BAND
            lists = lambda rows, k: pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * k, np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64))
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()), lists(bands, width), lists(sketches, 6)],
                names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "sketch"])

    return run


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``100 * intersection >= percent * union``."""
    both = np.concatenate([one, two])
    both.sort(kind="stable")  # merges sorted runs
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have ``100 * intersection >= percent * union``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                keep.append(similar(np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("hashes").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def alike(percent: int) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` allow the similarity."""
    differs = [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])
                           .bitwiseOR(F.col("x.sketch")[i + 3].bitwiseXOR(F.col("y.sketch")[i + 3]))) for i in range(3)]
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return sizes & (differs[0] + differs[1] + differs[2] <= most_differing(percent))


def most_differing(percent: int) -> int:
    """Values in which the sketches of sets with this similarity may differ; unequal ones show it 3 times in 4."""
    return int((1 - percent / 100 + SLACK) * 0.75 * 2 * FUNCTIONS) + 1


def links_within(groups: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join different components within each group of ``first, doc_id, component``.

    A group of more than ``GROUP_ROWS`` documents is cut into blocks, and each pair of blocks is compared in a
    task of its own. Pairs are compared in place and only the links that join components come out.
    """
    sizes = stage(groups.groupBy("first").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("first", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("blocks")), "mixed-groups")
    rows = (groups.join(sizes, "first").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("first", "doc_id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    rows = rows.join(sketches, "doc_id").join(sets, "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        ids, block, size = (group[c].to_numpy() for c in ("doc_id", "block", "n_shingles"))
        sketch = np.stack(group["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, 6).view(np.uint64))
        hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
        _, part, n_parts = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
        found = []
        for x in np.flatnonzero(part != n_parts.argmax()):  # the largest component needs no look inside
            differs = np.bitwise_count((sketch[:, :3] ^ sketch[x, :3]) | (sketch[:, 3:] ^ sketch[x, 3:])).sum(1)
            likely = (part != part[x]) & (differs <= most_differing(percent)) & (100 * np.minimum(size, size[x]) >= percent * np.maximum(size, size[x]))
            if block.min() < block.max():
                likely &= block != block[x]
            likely = np.flatnonzero(likely)
            for y in likely[differs[likely].argsort()]:
                if part[x] != part[y] and similar(hashes[x], hashes[y], percent):
                    found.append((ids[x], ids[y]))
                    part[part == part[x]] = part[y]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return rows.groupBy("first", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id`` bigint, ``text``).

    A document's set holds its distinct shingles of so many words, lower-cased in ASCII; a shorter
    text is one shingle. Documents are linked when their sets reach the similarity, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null, empty and blank texts are linked with
    nothing. Rows that share a ``doc_id`` count as one document; rows without one get a null component
    and are kept.

    Equal sets are merged first, so a huge group of copies is one entry. In each bucket the others are
    compared with its first document. Where this leaves separate components among the documents that share a first
    one, these are compared with each other, so groups that hang together cost one comparison per document
    and no link is lost.
    """
    signed = stage(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                   .mapInArrow(sign(words), "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch array<long>"), "signatures")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = stage(full.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first")), "equal-sets")
    single = stage(full.join(copies.withColumnRenamed("first", "doc_id"), ["set_1", "set_2", "doc_id"])
                   .dropDuplicates(["set_1", "set_2", "doc_id"]), "distinct-sets")
    entries = single.select("doc_id", F.explode("bands").alias("band"))
    buckets = stage(entries.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").drop("last"), "buckets")
    members = stage(entries.join(buckets, "band"), "bucket-members")

    near = members.select("doc_id").distinct()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in set_hashes(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["doc_id", "hashes"])

    sets = stage(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("text IS NOT NULL")
                 .join(near, "doc_id").mapInArrow(hashes, "doc_id long, hashes binary"), "full-sets")
    sketches = single.select("doc_id", "n_shingles", "sketch")
    pairs = (members.where("doc_id > first").select("first", "doc_id").distinct().alias("p")
             .join(sketches.alias("x"), F.col("p.first") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("p.doc_id") == F.col("y.doc_id"))
             .where(alike(percent)).select(F.col("p.first").alias("a"), F.col("p.doc_id").alias("b")))
    links = stage(confirmed(stage(pairs, "star-pairs"), sets, percent), "star-links")

    found = stage(connected_components(links), "star-components").withColumnRenamed("node", "doc_id")
    groups = members.select("first", "doc_id").distinct().join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    groups = stage(groups, "bucket-groups")
    more = links_within(groups, sketches, sets, percent)
    joined = stage(connected_components(links.union(more)), "components")

    classes = stage(copies.join(joined, F.col("first") == F.col("node"), "left")
                   .select("set_1", "set_2", F.coalesce("component", "first").alias("component_id")), "set-components")
    result = signed.select("doc_id", "n_shingles", "set_1", "set_2").join(classes, ["set_1", "set_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
