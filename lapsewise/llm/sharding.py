"""Assign rows to shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table, and the shards
take turns claiming their next free slot. All get equally many slots (to within one), and when a shard is added
or removed, nearly all other slots stay with their shards. The table is small and goes to
every task, where a row's key finds its slot and shard in constant time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_SHARD = 100  # shards' shares differ by at most one part in so many
FILE_ROWS = 1_000_000


def next_prime(n: int) -> int:
    while n < 2 or any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def lookup_table(shards: Sequence[str], slots: int | None = None) -> np.ndarray:
    """For each slot the index of its shard in ``shards``; ``slots`` must be prime, and stay the same as shards come and go."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must have different names, and there must be at least one")
    slots = slots or next_prime(SLOTS_PER_SHARD * len(shards))
    if slots < len(shards) or next_prime(slots) != slots:
        raise ValueError("the number of slots must be prime and at least the number of shards")
    offset = np.array([xxhash.xxh3_64_intdigest(s, 1) % slots for s in shards])
    skip = np.array([xxhash.xxh3_64_intdigest(s, 2) % (slots - 1) + 1 if slots > 2 else 1 for s in shards])
    table, asked, filled = np.full(slots, -1), np.zeros(len(shards), np.int64), 0
    while True:
        for shard in range(len(shards)):
            while table[slot := (offset[shard] + asked[shard] * skip[shard]) % slots] >= 0:
                asked[shard] += 1
            table[slot] = shard
            filled += 1
            if filled == slots:
                return table


def row_hash(rows: DataFrame) -> Column:
    """Hash of all columns but maps, which have none; the same when a lost task runs again."""
    return F.xxhash64(F.lit(1), *(F.col(f.name) for f in rows.schema if f.dataType.typeName() != "map"))


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int | None = None) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, from the value of ``key`` alone.

    Equal keys share a shard; null keys are spread by their whole row, so a column that is mostly null fills
    no single shard. Columns that have one of the new names are replaced.
    """
    rows = rows.withColumn("_key", F.col(key)).drop("slot", "shard")
    table = lookup_table(shards, slots)
    places = rows.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(table.tolist())], "slot int, shard string")
    hashed = F.when(F.col("_key").isNull(), row_hash(rows.drop("_key"))).otherwise(F.xxhash64("_key"))
    return rows.withColumn("slot", F.pmod(hashed, F.lit(len(table))).cast("int")).drop("_key").join(F.broadcast(places), "slot")


def write_shards(assigned: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write one folder of Parquet files for each shard; a large shard is written by several tasks."""
    sizes = assigned.groupBy("shard").count().select("shard", F.ceil(F.col("count") / file_rows).alias("_files"))
    parts = assigned.join(F.broadcast(sizes), "shard").withColumn("_part", F.pmod(row_hash(assigned), "_files"))
    parts.repartition("shard", "_part").drop("_files", "_part").write.partitionBy("shard").parquet(path)
