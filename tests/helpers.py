"""Small tables written as Parquet in the layout the jobs read."""

import os

from lapsewise.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    """Write each ``name=[rows]`` with the declared schema of ``name`` (missing columns null)."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [tuple(r.get(f, None) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
