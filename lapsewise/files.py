"""Small files and file listings in any store that Spark reaches."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop path object and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change of a file, or of every file at any level of a folder."""
    place, fs = file_system(spark, path)
    files, found = fs.listFiles(place, True), {}
    while files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def is_folder(spark: SparkSession, path: str) -> bool:
    place, fs = file_system(spark, path)
    return fs.getFileStatus(place).isDirectory()


def read_json(spark: SparkSession, path: str):
    """The value written by ``write_json``, or None."""
    place, fs = file_system(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    """Replace a small state file by writing a sibling and renaming it over the old one."""
    place, fs = file_system(spark, path)
    new, _ = file_system(spark, path + ".tmp")
    out = fs.create(new, True)
    out.write(bytearray(json.dumps(value).encode("utf-8")))
    out.close()
    if fs.exists(place):
        fs.delete(place, False)
    fs.rename(new, place)
