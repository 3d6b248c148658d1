"""Text normalisation shared by column names, categories and cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls 9-13 and 28-31, the space,
# NEL, NO-BREAK SPACE and the Unicode space separators. Written as \x{..} escapes, which
# both Java regular expressions (Spark) and RE2 (DuckDB) accept.
_WS_CODEPOINTS = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]
WHITESPACE_CLASS = "[" + "".join(
    f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}" for lo, hi in _WS_CODEPOINTS
) + "]"

_EDGE_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space, Unicode spaces and tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def normalize_category(col: Column | str, missing: str = "unknown") -> Column:
    """Trim and lower-case; null, '' and 'nan' (any case) become ``missing``."""
    t = F.lower(trim_ws(col))
    return F.when(t.isNull() | t.isin("", "nan"), F.lit(missing)).otherwise(t)


def normalize_name(col: Column | str, strict: bool = True) -> Column:
    """Column-name normalisation: trim, lower-case, white-space runs to '_'.

    The strict form also removes every character outside ``a-z``, ``0-9`` and ``_``.
    CamelCase is not split (``PremiumPrice`` gives ``premiumprice``).
    """
    loose = F.regexp_replace(F.lower(trim_ws(col)), f"{WHITESPACE_CLASS}+", "_")
    if not strict:
        return loose
    return F.regexp_replace(loose, "[^a-z0-9_]", "")


def normalize_name_py(name: str, strict: bool = True) -> str:
    """The same rule for names known on the driver (schema fields)."""
    import re

    ws = "".join(
        chr(lo) if lo == hi else f"{chr(lo)}-{chr(hi)}" for lo, hi in _WS_CODEPOINTS
    )
    out = re.sub(f"[{ws}]+", "_", str(name).strip().lower())
    return re.sub(r"[^a-z0-9_]", "", out) if strict else out
