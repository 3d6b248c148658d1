"""Reference SQL (DuckDB dialect) stating what queries return, kept beside the jobs.

Each ``<name>.sql`` file in this folder computes the result of the job of the same
name from the raw tables, registered as views under their table names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql"):
            with open(os.path.join(_HERE, fn), encoding="utf-8") as fh:
                out[fn[:-4]] = fh.read()
    return out
