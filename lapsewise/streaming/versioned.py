"""A table kept as numbered snapshots with commit markers, for idempotent upserts.

Snapshot ``v`` is written from the newest committed snapshot before ``v`` plus the
new rows, then committed by a marker file. Replaying version ``v`` (a restarted
micro-batch keeps its batch id) rewrites the same snapshot from the same inputs,
so a stop at any point never loses or double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewise.files import is_folder, list_files, read_json, write_json


def stream_files(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, of a pattern of folders, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" in source or is_folder(spark, source):
        return reader.parquet(source)
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_state(spark: SparkSession, base: str, source: str) -> str:
    """Folder for a stream's table and progress: the last one, or a new one if a file that it consumed has changed."""
    files, state = list_files(spark, source), read_json(spark, f"{base}/consumed.json") or {"run": 0, "files": {}}
    changed = any(files.get(path) != version for path, version in state["files"].items())
    run = state["run"] + changed
    write_json(spark, f"{base}/consumed.json", {"run": run, "files": files})
    return f"{base}/run-{run}"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _data(self, version: int) -> str:
        return f"{self.path}/v{version:020d}"

    def _marker(self, version: int):
        return self._Path(f"{self.path}/_commits/{version:020d}")

    def committed(self) -> list[int]:
        commits = self._Path(f"{self.path}/_commits")
        if not self._fs.exists(commits):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(commits))

    def latest_before(self, version: int | None = None) -> int | None:
        done = [v for v in self.committed() if version is None or v < version]
        return done[-1] if done else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (older than ``before`` when given); empty when none."""
        v = self.latest_before(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(v))

    def write(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._data(version))
        self.commit(version)

    def commit(self, version: int) -> None:
        out = self._fs.create(self._marker(version), True)
        out.close()
