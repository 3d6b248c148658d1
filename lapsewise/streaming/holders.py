"""Current-holder records: merge re-sent register deliveries, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import output_path, source_tag
from lapsewise.sources.tables import POLICYHOLDERS, read_table, table_path
from lapsewise.streaming.bucketed import BucketedTable
from lapsewise.streaming.versioned import VersionedTable, stream_files, stream_state

HOLDER_COLUMNS = tuple(POLICYHOLDERS.fieldNames())
CURRENT_SCHEMA = (
    "holder_ref string, row_no bigint, age double, gender string, income_lpa double, smoker string, "
    "city string, region string, updated_at timestamp, loaded_at timestamp, n_versions bigint"
)
_ORDERED = ["loaded_at", "row_no"] + [c for c in HOLDER_COLUMNS if c not in ("loaded_at", "row_no")]


def _pick_latest(df: DataFrame, versions: F.Column) -> DataFrame:
    """One row per holder_ref: the greatest (loaded_at, row_no), and the summed version count.

    ``max`` over a struct led by (loaded_at, row_no) aggregates partially before the
    shuffle, so a holder re-sent millions of times costs one small buffer per task.
    """
    best = F.max(F.struct(*[F.col(c) for c in _ORDERED])).alias("_lw_best")
    agg = df.groupBy("holder_ref").agg(best, F.sum(versions).cast("long").alias("n_versions"))
    return agg.select(
        "holder_ref", *[F.col(f"_lw_best.{c}").alias(c) for c in HOLDER_COLUMNS if c != "holder_ref"], "n_versions"
    )


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Current record per holder from raw deliveries."""
    return _pick_latest(deliveries.select(*HOLDER_COLUMNS), F.lit(1))


def merge_latest(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fold new deliveries into an earlier current table; equal to one run over all rows."""
    cur = current.select(*HOLDER_COLUMNS, "n_versions")
    new = deliveries.select(*HOLDER_COLUMNS, F.lit(1).cast("long").alias("n_versions"))
    return _pick_latest(cur.unionByName(new), F.col("n_versions")).select(
        *[c.split(" ")[0] for c in CURRENT_SCHEMA.split(", ")]
    )


def holders_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole register into the current-holders table (rerun-safe) and return it."""
    src = table_path(data_dir, "policyholders")
    table = VersionedTable(spark, output_path(spark, f"current_holders/{source_tag(src)}"), CURRENT_SCHEMA)
    # a full run starts from nothing, and writes a new snapshot beside the previous result
    last = table.latest_before()
    table.write(0 if last is None else last + 1, merge_latest(spark.createDataFrame([], CURRENT_SCHEMA), read_table(spark, data_dir, "policyholders")))
    return table.read()


def ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Start a stream that merges every micro-batch of register files into ``target``.

    Progress lives in ``checkpoint``; a batch repeated after a stop is merged into the same earlier
    version, or skipped if it was committed (see ``BucketedTable``), so the result is exactly once.
    Only the buckets that hold a delivered holder are written.
    """
    table = BucketedTable(spark, target, CURRENT_SCHEMA, "holder_ref")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch, merge_latest)

    return (
        stream_files(spark, source, POLICYHOLDERS, max_files)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    ), table


def holders_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register into the current-holders table, then return the table."""
    src = table_path(data_dir, "policyholders")
    base = stream_state(spark, output_path(spark, f"current_holders_stream/{source_tag(src)}"), src)
    # tables without buckets, of earlier releases, lie in ``base`` itself
    query, table = ingest_stream(spark, src, f"{base}/buckets/table", f"{base}/buckets/_checkpoint")
    query.awaitTermination()
    return table.read()
