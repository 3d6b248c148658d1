"""Preparation of model input that is fitted on one table, saved, and applied to others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewise.files import read_json, write_json
from lapsewise.operators.cleaning import apply_codes, column_medians, column_modes, fill_columns, label_codes
from lapsewise.session import stage

TEXT_MISSING = "unknown"


@dataclass(frozen=True)
class Preparation:
    """How to turn raw feature columns into standardised numbers, as learned from a training table.

    ``fills`` holds a value for each feature's gaps, ``scaling`` its mean and deviation. ``codes`` has a row ``column_name, value,
    code`` for each category; categories that the training table didn't have count as gaps.
    """

    features: tuple[str, ...]
    fills: dict[str, float | str]
    codes: DataFrame | None
    scaling: dict[str, tuple[float, float]]

    def encoded(self, df: DataFrame) -> DataFrame:
        """The features of ``df`` as numbers without gaps, beside its other columns."""
        df = fill_columns(df, self.fills)
        for name in self.features:
            if isinstance(self.fills[name], str):
                own = self.codes.where(F.col("column_name") == name).select("value", "code")
                usual = own.where(F.col("value") == self.fills[name]).first()
                df = apply_codes(df, name, own).fillna({name: float(usual["code"]) if usual else 0.0})
        return df.withColumns({name: F.col(name).cast("double") for name in self.features})

    def apply(self, df: DataFrame) -> DataFrame:
        """The features of ``df`` filled, coded and standardised as on the training table; other columns stay."""
        return self.encoded(df).withColumns({
            name: (F.col(name) - mean) / deviation if deviation else F.lit(0.0) for name, (mean, deviation) in self.scaling.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        if self.codes is not None:
            self.codes.write.parquet(f"{path}/codes")
        write_json(spark, f"{path}/statistics.json", {"features": self.features, "fills": self.fills, "scaling": self.scaling, "coded": self.codes is not None})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        saved = read_json(spark, f"{path}/statistics.json")
        if saved is None:
            raise FileNotFoundError(f"no preparation is saved in {path}")
        codes = spark.read.parquet(f"{path}/codes") if saved["coded"] else None
        return cls(tuple(saved["features"]), saved["fills"], codes, {name: tuple(pair) for name, pair in saved["scaling"].items()})


def fit_preparation(train: DataFrame, features: Sequence[str]) -> Preparation:
    """Learn medians and modes for gaps, codes of text values in sorted order, means and deviations.

    Every feature gets a fill value, also where ``train`` has no gaps, because other tables may have some. Constant features scale to 0.
    Pass a staged table: it is read several times.
    """
    texts = [name for name in features if not isinstance(train.schema[name].dataType, NumericType)]
    numbers = [name for name in features if name not in texts]
    medians, modes = column_medians(train, numbers), column_modes(train, texts)
    fills = {name: modes[name] or TEXT_MISSING if name in texts else medians[name] or 0.0 for name in features}
    codes = None
    for name in texts:
        own = label_codes(fill_columns(train.select(name), {name: fills[name]}), name).select(F.lit(name).alias("column_name"), "value", "code")
        codes = own if codes is None else codes.unionByName(own)
    if codes is not None:
        codes = stage(codes, "category-codes")
    numeric = Preparation(tuple(features), fills, codes, {}).encoded(train)
    row = numeric.agg(*(f(name).alias(f"{name}_{f.__name__}") for name in features for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    scaling = {}
    for name in features:
        mean, deviation, low, high = (row[f"{name}_{f}"] for f in ("avg", "stddev_pop", "min", "max"))
        scaling[name] = (mean or 0.0, deviation if low != high else 0.0)
    return Preparation(tuple(features), fills, codes, scaling)
