"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. A vector is filed in one cell and looks for
neighbours cell by cell, the nearest first, until no further cell can hold a vector within the
wanted distance. As cells are ruled out by a bound and not by a budget, the search finds all neighbours.
Vectors of a cell are compared exactly, in blocks, and only counts and a few links per vector come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.session import stage

SAMPLE = 20_000  # vectors that the codebooks are fitted to; all are filed
COPY_COST = 2000  # comparisons that take as long as sending a vector to a cell
BLOCK_ROWS = 2000  # vectors of a cell that one task compares with as many others


def fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centres of a k-means clustering."""
    random = np.random.default_rng(4)
    centres = points[random.permutation(len(points))[:size]]
    for _ in range(12):
        nearest = distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def cell_gaps(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own centre, and least squared distance to any point that has another one."""
    squares = distances(points, centres)
    own = squares.argmin(1)
    apart = np.sqrt(np.maximum(distances(centres, centres), 1e-30))[own]
    gaps = np.maximum(squares - squares[np.arange(len(points)), own][:, None], 0) / (2 * apart)
    gaps[np.arange(len(points)), own] = 0
    return own, gaps**2


def visited_cells(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of vector and cell within the radius, and each vector's own cell.

    Multi-sequence traversal: both halves' centres are sorted by distance, and cells are taken in the order of their
    two ranks until the sum of the distances passes the radius.
    """
    half = units.shape[1] // 2
    (one, gaps_1), (two, gaps_2) = cell_gaps(units[:, :half], books[0]), cell_gaps(units[:, half:], books[1])
    order_1, order_2 = gaps_1.argsort(1, kind="stable"), gaps_2.argsort(1, kind="stable")
    gaps_1, gaps_2 = np.take_along_axis(gaps_1, order_1, 1), np.take_along_axis(gaps_2, order_2, 1)
    rows, cells = [], []
    for i in range(len(books[0])):
        for j in range(len(books[1])):
            near = np.flatnonzero(gaps_1[:, i] + gaps_2[:, j] <= radius**2 + 1e-9)
            if not len(near):
                break
            rows.append(near)
            cells.append(order_1[near, i] * len(books[1]) + order_2[near, j])
    return np.concatenate(rows), np.concatenate(cells), one * len(books[1]) + two


def fit_index(sample: np.ndarray, rows: float, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks of the size at which a search costs least, judged by the cells that sampled vectors visit.

    More cells mean fewer vectors to compare with in each, but also more cells within the radius. ``rows`` are to be filed.
    """
    half, best, size = sample.shape[1] // 2, None, 4
    while True:
        books = fit_codebook(sample[:, :half], size), fit_codebook(sample[:, half:], size)
        visits = len(visited_cells(sample[:1000], books, radius)[0]) / len(sample[:1000])
        cost = visits * (COPY_COST + rows / (len(books[0]) * len(books[1])))
        if best and cost >= best[0]:
            return best[1]
        best, size = (cost, books), 2 * size
        if size > len(sample) // 40:
            return books


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of doubles; a shorter vector is filled up with zeros."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        values = np.asarray(vector.values)
        matrix[row, :len(values)] = values
    return matrix


def compare_block(group: pa.Table, width: int, least: float) -> pa.Table:
    """How many filed vectors each visitor is linked with; and a root for every linked vector, the same for all that links connect."""
    vectors = as_matrix(group["vector"], width)
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    visits, filed = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("visits", "filed"))
    length = np.sqrt((vectors**2).sum(1))
    linked = vectors[visits] @ vectors[filed].T / (length[visits][:, None] * length[filed]) >= least
    linked |= visits[:, None] == filed
    counts = linked @ copies[filed]
    root = np.arange(len(ids))
    a, b = np.nonzero(linked)
    a, b = visits[a], filed[b]
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, a, root[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    totals = np.zeros(len(ids), np.int64)
    totals[visits] = counts
    keep = (totals > 0) | (root != np.arange(len(ids)))
    return pa.table({"a": ids[keep], "b": ids[root[keep]], "n": totals[keep]})


def similar_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id`` (bigint), ``embedding``, ``label``.

    Two vectors are linked when their labels are equal and their cosine is at least ``least``. Vectors that are
    null, empty or zero or hold null or non-finite values, and rows without label or ``vec_id``, are linked with
    nothing; the latter have no component and are kept. Vectors of other lengths count as filled up with zeros. Exact copies are
    merged before the search, so a huge group of them is one entry.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumns({"key_1": F.xxhash64("label", "embedding"), "key_2": F.xxhash64(F.lit(1), "label", "embedding")})
    entries = stage(rows.where("usable").groupBy("key_1", "key_2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first(vector).alias("vector")), "distinct-vectors")

    n, width, labels = entries.agg(F.count("*"), F.max(F.size("vector")), F.approx_count_distinct("label")).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = as_matrix(entries.where(F.pmod("key_1", F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / n))).select("vector").toArrow()["vector"], width)
    sample = sample / np.sqrt((sample**2).sum(1))[:, None] if len(sample) else np.eye(1, width)
    radius = (2 - 2 * least) ** 0.5
    sent = entries.sparkSession.sparkContext.broadcast(fit_index(sample, n / labels, radius))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = as_matrix(batch.column("vector"), width)
                row, cell, own = visited_cells(vectors / np.sqrt((vectors**2).sum(1))[:, None], sent.value, radius)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(cell.astype(np.int32)), pa.array(own[row] == cell)],
                                                 names=[*batch.schema.names, "cell", "filed"])

    visits = stage(entries.select("id", "copies", "label", "vector").mapInArrow(
        visit, entries.select("id", "copies", "label", "vector").withColumns({"cell": F.lit(0), "filed": F.lit(True)}).schema), "cell-visits")
    # Vectors filed in a cell and its visitors are cut into blocks; every pair of blocks meets once.
    cells = stage(visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("v"), F.ceil(F.count_if("filed") / BLOCK_ROWS).cast("int").alias("f"))
                  .where("f > 0"), "cells")
    block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    placed = visits.join(cells, ["label", "cell"])
    as_visitor = placed.withColumns({"i": block("v"), "j": F.explode(F.sequence(F.lit(0), F.col("f") - 1)), "visits": F.lit(True)})
    as_visitor = as_visitor.withColumn("filed", F.col("filed") & (block("f") == F.col("j")))
    as_filed = placed.where("filed").withColumns({"j": block("f"), "i": F.explode(F.sequence(F.lit(0), F.col("v") - 1)), "visits": F.lit(False)})
    as_filed = as_filed.where(F.col("i") != block("v"))
    columns = ["label", "cell", "i", "j", "id", "copies", "vector", "visits", "filed"]
    found = stage(as_visitor.select(columns).union(as_filed.select(columns)).groupBy("label", "cell", "i", "j")
                  .applyInArrow(lambda group: compare_block(group, width, least), "a long, b long, n long"), "vector-links")

    # Entries that share an id are one vector, whose links are added up.
    counts = found.groupBy("a").agg((F.sum("n") - 1).alias("n_links")).withColumnRenamed("a", "id")
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    classes = stage(entries.select("key_1", "key_2", "id").join(counts, "id", "left").join(components, "id", "left")
                    .select("key_1", "key_2", "n_links", F.coalesce("component", "id").alias("component")), "vector-classes")
    joined = rows.drop("embedding").join(classes, ["key_1", "key_2"], "left")
    return joined.select("vec_id", F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                         F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
