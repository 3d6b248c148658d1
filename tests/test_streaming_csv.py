"""Incremental ingest survives restarts; CSV reading keeps text exactly and fails clearly."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare_frames
from lapsewise.sources.csv import csv_scan, read_csv_text, write_csv
from lapsewise.sources.tables import POLICYHOLDERS, read_table
from lapsewise.streaming.cities import city_count_stream
from lapsewise.streaming.holders import CURRENT_SCHEMA, ingest_stream, latest_versions, merge_latest


def _deliveries(spark, odd, folder, parts=4):
    """Split the register into files by loaded_at, delivered one file per trigger."""
    holders = read_table(spark, odd, "policyholders")
    ranked = holders.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "row_no")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{p}"))
    return holders, [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def test_merge_equals_one_run(spark, odd):
    holders = read_table(spark, odd, "policyholders")
    early, late = holders.where("row_no % 3 = 0"), holders.where("row_no % 3 <> 0")
    merged = merge_latest(latest_versions(early), late)
    assert compare_frames(merged.toPandas(), latest_versions(holders).select(*merged.columns).toPandas()) is None


def test_stream_restart_exactly_once(spark, odd, tmp_dir):
    holders, parts = _deliveries(spark, odd, os.path.join(tmp_dir, "src"))
    incoming = os.path.join(tmp_dir, "incoming")
    os.makedirs(incoming)
    target, ckpt = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ckpt")
    # deliver half, stop, then deliver the rest and restart from the checkpoint
    for i, p in enumerate(parts[:2]):
        os.rename(p, os.path.join(incoming, f"d{i}"))
    q, table = ingest_stream(spark, incoming + "/*", target, ckpt, max_files=1)
    q.awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        os.rename(p, os.path.join(incoming, f"d{i}"))
    q, table = ingest_stream(spark, incoming + "/*", target, ckpt, max_files=1)
    q.awaitTermination()
    # a third start finds nothing new and changes nothing
    q, table = ingest_stream(spark, incoming + "/*", target, ckpt, max_files=1)
    q.awaitTermination()
    got = table.read().toPandas()
    want = latest_versions(holders).select(*[c.split(" ")[0] for c in CURRENT_SCHEMA.split(", ")]).toPandas()
    assert len(table.committed()) >= 4
    assert compare_frames(got, want) is None


def test_replayed_batch_is_idempotent(spark, odd, tmp_dir):
    from lapsewise.streaming.versioned import VersionedTable

    holders = read_table(spark, odd, "policyholders")
    t = VersionedTable(spark, os.path.join(tmp_dir, "v"), CURRENT_SCHEMA)
    b0, b1 = holders.where("row_no % 2 = 0"), holders.where("row_no % 2 = 1")
    t.write(0, merge_latest(t.read(before=0), b0))
    t.write(1, merge_latest(t.read(before=1), b1))
    t.write(1, merge_latest(t.read(before=1), b1))  # the batch replayed after a stop
    assert t.read().agg(F.sum("n_versions")).first()[0] == holders.count()


def test_update_writes_only_its_buckets(spark, odd, tmp_dir):
    from lapsewise.streaming.bucketed import BucketedTable

    holders = read_table(spark, odd, "policyholders")
    one = holders.where("holder_ref IS NOT NULL").orderBy("row_no").limit(1)
    table = BucketedTable(spark, os.path.join(tmp_dir, "b"), CURRENT_SCHEMA, "holder_ref")
    table.upsert(0, holders, merge_latest)
    table.upsert(1, one, merge_latest)
    table.upsert(1, one, merge_latest)  # the batch comes again after a stop
    table.upsert(2, holders.limit(0), merge_latest)
    before, after = table.manifest(before=1)["folders"], table.manifest()["folders"]
    assert len(before) > 1 and len([b for b in after if after[b] != before[b]]) == 1
    want = latest_versions(holders.unionByName(one)).select(*table.read().columns)
    assert compare_frames(table.read().toPandas(), want.toPandas()) is None
    assert table.read(before=1).agg(F.sum("n_versions")).first()[0] == holders.count()


def test_city_stream_matches_batch(spark, odd, tmp_dir):
    holders, parts = _deliveries(spark, odd, os.path.join(tmp_dir, "src"), parts=3)
    incoming = os.path.join(tmp_dir, "incoming")
    os.makedirs(incoming)
    for i, p in enumerate(parts):
        os.rename(p, os.path.join(incoming, f"d{i}"))
    q, table = city_count_stream(spark, incoming + "/*", os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "c"), max_files=1)
    q.awaitTermination()
    got = table.read()
    assert got.agg(F.sum("n_rows")).first()[0] == holders.count()


def test_folder_table_equals_batch_and_resumes_in_another_session(spark, odd, tmp_dir):
    from lapsewise.streaming.cities import city_counts_stream
    from lapsewise.streaming.holders import holders_incremental_load, holders_latest_version

    spark.conf.set("lapsewise.output.dir", os.path.join(tmp_dir, "out"))
    try:
        path = os.path.join(tmp_dir, "policyholders.parquet")
        holders = read_table(spark, odd, "policyholders")
        holders.where("row_no % 2 = 0").repartition(3).write.parquet(path)
        first = holders_incremental_load(spark, tmp_dir)
        assert compare_frames(first.toPandas(), holders_latest_version(spark, tmp_dir).toPandas()) is None
        holders.where("row_no % 2 = 1").repartition(2).write.mode("append").parquet(path)
        again = spark.newSession()
        again.conf.set("lapsewise.output.dir", os.path.join(tmp_dir, "out"))
        second = holders_incremental_load(again, tmp_dir)
        assert second.agg(F.sum("n_versions")).first()[0] == holders.count()
        assert first.agg(F.sum("n_versions")).first()[0] == holders.where("row_no % 2 = 0").count()
        assert city_counts_stream(again, tmp_dir).agg(F.sum("n_rows")).first()[0] == holders.count()
        assert {os.path.basename(p) for p in os.listdir(os.path.join(tmp_dir, "out", "current_holders_stream"))}
        holders.where("row_no % 3 = 0").write.mode("overwrite").parquet(path)  # files that were read are gone: start afresh
        assert holders_incremental_load(again, tmp_dir).agg(F.sum("n_versions")).first()[0] == holders.where("row_no % 3 = 0").count()
    finally:
        spark.conf.unset("lapsewise.output.dir")


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    # made-up register rows with awkward text for the test
    rows = [
        (1, "IH1", 30.0, "  Male ", 5.5, "NA", "Pune, \"West\"", "\tNorth", None, None),
        (2, "IH2", None, "", 0.0, "yes", "Bhīmkot", "n/a", None, None),
        (3, "IH3", 41.25, "None", 1.123456789, " Yes", "nan", "East", None, None),
    ]
    df = spark.createDataFrame(rows, POLICYHOLDERS).withColumn("loaded_at", F.current_timestamp())
    path = os.path.join(tmp_dir, "h.csv")
    write_csv(df, path)
    got = {r["row_no"]: r for r in csv_scan(spark, path, POLICYHOLDERS).collect()}
    assert got[1]["gender"] == "  Male " and got[1]["smoker"] is None and got[1]["city"] == 'Pune, "West"'
    assert got[1]["region"] == "\tNorth"
    assert got[2]["gender"] is None and got[2]["region"] is None and got[2]["city"] == "Bhīmkot"
    assert got[3]["gender"] is None and got[3]["income_lpa"] == 1.123456789 and got[3]["city"] is None


def test_csv_errors(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, os.path.join(tmp_dir, "missing.csv"), POLICYHOLDERS)
    bad = os.path.join(tmp_dir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write(",".join(POLICYHOLDERS.fieldNames()) + "\n")
        fh.write("1,IH1,not-a-number,M,1,no,c,r,,2031-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception, match="parse error"):
        csv_scan(spark, bad, POLICYHOLDERS).collect()
    assert read_csv_text(spark, bad).count() == 1


def test_csv_columns_are_found_by_name(spark, tmp_dir):
    from pyspark.sql.types import StructType

    schema = StructType().add("row_no", "long").add("income_lpa", "double").add("city", "string")

    def scan(text, **options):
        path = os.path.join(tmp_dir, f"{abs(hash(text))}.csv")
        with open(path, "w") as fh:
            fh.write(text)
        return [tuple(r) for r in csv_scan(spark, path, schema, **options).collect()]

    assert scan("City, Income LPA ,extra,Row_No\nPune,5.5,x,1\n") == [(1, 5.5, "Pune")]
    assert scan('row_no,income_lpa,city\n1,2,"two\nlines"\n', multiline=True) == [(1, 2.0, "two\nlines")]
    with pytest.raises(ValueError, match="city"):
        scan("row_no,income_lpa\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        scan("row_no,income lpa,income_lpa,city\n1,2,3,x\n")
