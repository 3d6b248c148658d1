"""A table in hash buckets, of which an update rewrites only those that its keys fall into.

Each version has a small manifest: the folder that holds each bucket's current files. A version's folder is new
in every attempt, and nothing is removed, so earlier versions stay readable and a failed attempt leaves no trace in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.files import read_json, write_json
from lapsewise.session import TABLE_BUCKETS, conf_int
from lapsewise.streaming.versioned import VersionedTable


class BucketedTable(VersionedTable):
    """Rows by ``key``. The number of buckets is that of the first version; ``lapsewise.table.buckets`` sets it."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def manifest(self, before: int | None = None) -> dict:
        """``buckets``, their number, and ``folders``, by bucket, of the newest version (older than ``before`` when given)."""
        version = self.latest_before(before)
        if version is None:
            return {"buckets": conf_int(self.spark, TABLE_BUCKETS, 64), "folders": {}}
        return read_json(self.spark, self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:020d}.json"

    def read(self, before: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The newest version (older than ``before`` when given), or some of its buckets."""
        folders = self.manifest(before)["folders"]
        paths = [f"{self.path}/{folder}/bucket={b}" for b, folder in folders.items() if buckets is None or int(b) in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, version: int, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``rows`` fall into by ``merge(their current rows, rows)``.

        A version that was committed before is left as it is: a stream that repeats a batch after a stop adds nothing.
        """
        if version in self.committed():
            return
        manifest = self.manifest(version)
        bucket = F.pmod(F.hash(self.key), F.lit(manifest["buckets"])).alias("bucket")
        touched = {r["bucket"] for r in rows.select(bucket).distinct().collect()}  # no more than there are buckets
        if touched:
            folder = f"v{version:020d}-{uuid.uuid4().hex}"
            merged = merge(self.read(version, touched), rows).select("*", bucket)
            merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
            manifest["folders"] |= {str(b): folder for b in touched}
        write_json(self.spark, self._manifest_path(version), manifest)
        self.commit(version)
