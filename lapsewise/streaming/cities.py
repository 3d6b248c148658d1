"""Running row counts per normalised city over the register delivery stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.text import normalize_category
from lapsewise.plans.features import city_tier_column
from lapsewise.session import output_path, source_tag
from lapsewise.sources.tables import POLICYHOLDERS, table_path
from lapsewise.streaming.versioned import VersionedTable, stream_files, stream_state

COUNTS_SCHEMA = "city_norm string, n_rows bigint, city_tier string"


def city_count_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Stateful count per city (state in the checkpoint), each batch's totals written as a snapshot."""
    table = VersionedTable(spark, target, COUNTS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch.select("city_norm", "n_rows", city_tier_column("n_rows").alias("city_tier")))

    counts = (
        stream_files(spark, source, POLICYHOLDERS, max_files)
        .select(normalize_category("city").alias("city_norm"))
        .groupBy("city_norm")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, table


def city_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised city and the city tier, maintained over the register stream."""
    src = table_path(data_dir, "policyholders")
    base = stream_state(spark, output_path(spark, f"city_counts_stream/{source_tag(src)}"), src)
    query, table = city_count_stream(spark, src, f"{base}/table", f"{base}/_checkpoint")
    query.awaitTermination()
    return table.read()
