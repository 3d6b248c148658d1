"""Reproducible Gaussian noise keyed by a row identifier.

``randn(seed)`` depends on how rows are partitioned; hashing the key instead gives
every row the same draw however the table is split or recomputed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _uniform(hex_digest: Column, start: int) -> Column:
    digits = F.substring(hex_digest, start, 8)
    return (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_32)


def unit_normal(key: Column | str, seed: int = 42) -> Column:
    """Standard normal draw by Box-Muller on md5('<seed>:<key>').

    u1 and u2 come from hex digits 1-8 and 9-16 of the digest, each as
    (integer + 0.5) / 2^32, so both lie strictly inside (0, 1).
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    u1 = _uniform(h, 1)
    u2 = _uniform(h, 9)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian_noise(key: Column | str, std: float = 0.2, seed: int = 42) -> Column:
    """Zero-mean normal noise with standard deviation ``std``."""
    return F.lit(float(std)) * unit_normal(key, seed)
