"""Group a training table into cells whose rows no decision tree can tell apart.

A tree compares a feature with a bounded number of thresholds. Rows that lie between the same thresholds and have the same label
are alike to it, so one row with their number stands for all of them, and growing trees takes no longer on a larger table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import stage

# Samples are drawn in Python workers; executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 64
ROWS = "_lw_rows"
_CELLS_PER_TASK = 100_000


def _splits(values: Sequence[float] | None, quantiles: Sequence[float]) -> list[float]:
    """Inner bounds of a feature's bins, from all its values where they are few, else from its quantiles."""
    if values is not None and len(values) <= MAX_BINS:
        values = sorted(values)
        return [(low + high) / 2 for low, high in zip(values, values[1:])] or values or [0.0]
    # A value that fills more than a bin gets one of its own.
    frequent = {low for low, high in zip(quantiles, quantiles[1:]) if low == high}
    return sorted({*quantiles, *(math.nextafter(v, math.inf) for v in frequent)})


def fit_bins(train: DataFrame, features: Sequence[str]) -> Bucketizer:
    """At most ``MAX_BINS`` bins of each feature: one for each of its values, or of about equally many rows if it has more."""
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    numbers = train.select(*(F.col(name).cast("double").alias(name) for name in features))
    row = numbers.agg(*(F.percentile_approx(name, shares, 10_000).alias(f"q_{name}") for name in features),
                      *(F.approx_count_distinct(name).alias(f"n_{name}") for name in features)).first()
    few = [name for name in features if row[f"n_{name}"] <= 2 * MAX_BINS]  # the estimate may be off
    values = numbers.agg(*(F.collect_set(name).alias(name) for name in few)).first().asDict() if few else {}
    splits = [[-math.inf, *_splits(values.get(name), row[f"q_{name}"] or []), math.inf] for name in features]
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[f"_lw_bin_{name}" for name in features])


def cells(train: DataFrame, bins: Bucketizer, label: str) -> DataFrame:
    """The bins and label of every cell that has rows, and their number ``_lw_rows``, in a fixed order."""
    keys = [*bins.getOutputCols(), label]
    counted = stage(bins.transform(train).groupBy(*keys).agg(F.count("*").cast("double").alias(ROWS)), "cells")
    return counted.coalesce(math.ceil(counted.count() / _CELLS_PER_TASK) or 1).sortWithinPartitions(*keys)


def bootstrap_counts(table: DataFrame, keys: Sequence[str], samples: int, seed: int) -> DataFrame:
    """Add ``_lw_drawn``: how many rows of each cell are in each of so many bootstrap samples.

    Every row is in a sample a Poisson(1) number of times, so a cell of n rows is Poisson(n) times. Draws depend on the cell alone, not on partitions.
    """
    @F.pandas_udf("array<double>")
    def draws(rows: pd.Series, start: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(s & (2**64 - 1)).poisson(n, samples).astype(float) for n, s in zip(rows, start)])

    return table.withColumn("_lw_drawn", draws(ROWS, F.xxhash64(F.lit(seed), *keys)))
