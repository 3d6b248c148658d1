"""Column-level expressions: every function maps Columns to a Column and runs JVM-side."""

from lapsewise.functions.numeric import (
    clip_lower,
    keyword_flag,
    safe_ratio,
    to_binary,
    to_number,
    to_number_or_null,
    weighted_sum,
)
from lapsewise.functions.text import (
    WHITESPACE_CLASS,
    normalize_category,
    normalize_name,
    trim_ws,
)
from lapsewise.functions.noise import gaussian_noise, unit_normal

__all__ = [
    "WHITESPACE_CLASS",
    "clip_lower",
    "gaussian_noise",
    "keyword_flag",
    "normalize_category",
    "normalize_name",
    "safe_ratio",
    "to_binary",
    "to_number",
    "to_number_or_null",
    "trim_ws",
    "unit_normal",
    "weighted_sum",
]
