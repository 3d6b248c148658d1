"""Profiling and cleaning jobs over the raw tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, BooleanType

from lapsewise.functions import to_binary, to_number
from lapsewise.functions.numeric import DECIMAL_PATTERN
from lapsewise.functions.text import trim_ws
from lapsewise.operators.cleaning import (
    CleanResult,
    clean_table,
    column_medians,
    column_modes,
    fill_columns,
)
from lapsewise.operators.profile import deduplicate, null_counts, null_profile, table_shape
from lapsewise.sources.tables import (
    MEDICAL_PROFILES,
    POLICYHOLDERS,
    RAW_TABLES,
    read_table,
    table_path,
)

HOLDER_MEAN_COLS = ("age", "income_lpa")
HOLDER_MODE_COLS = ("gender", "smoker", "city", "region", "updated_at")
HOLDER_TEXT_COLS = ("gender", "smoker", "city", "region")
MEDICAL_COLS = tuple(c for c in MEDICAL_PROFILES.fieldNames() if c != "row_no")
PLAN_NUMERIC_COLS = ("age", "oi", "monthly_premium", "policy_tier_encoded", "provider_type_encoded")
NUMERIC_VOTE = 0.8  # a column is numeric when strictly more than this share of rows parse


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of every raw table."""
    return _union([table_shape(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def null_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw table, with a '*' total row per table."""
    return _union([null_profile(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def dedup_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of identical register records (row_no aside), first delivery kept."""
    holders = read_table(spark, data_dir, "policyholders")
    return deduplicate(holders, "row_no", "n_copies").select(*POLICYHOLDERS.fieldNames(), "n_copies")


def clean_holders_result(spark: SparkSession, data_dir: str) -> CleanResult:
    holders = read_table(spark, data_dir, "policyholders")
    return clean_table(holders, "row_no", HOLDER_MEAN_COLS, HOLDER_MODE_COLS, text_cols=HOLDER_TEXT_COLS)


def clean_medical_result(spark: SparkSession, data_dir: str) -> CleanResult:
    medical = read_table(spark, data_dir, "medical_profiles")
    return clean_table(medical, "row_no", MEDICAL_COLS, (), cast_double=MEDICAL_COLS)


def clean_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register without exact repeats; numeric gaps take the mean, text gaps the mode."""
    return clean_holders_result(spark, data_dir).table.select(*POLICYHOLDERS.fieldNames())


def clean_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical profiles without exact repeats; every gap takes the column mean."""
    return clean_medical_result(spark, data_dir).table.select(*MEDICAL_PROFILES.fieldNames())


def _fill_text(value) -> str | None:
    if value is None:
        return None
    return repr(value) if isinstance(value, float) else str(value)


_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("nulls_before", LongType()), StructField("nulls_after", LongType()),
    StructField("strategy", StringType()), StructField("fill_value", StringType()),
    StructField("rows_before", LongType()), StructField("rows_after", LongType()),
])


def _report_rows(spark, data_dir, table, result: CleanResult):
    raw = read_table(spark, data_dir, table)
    cols = [c for c in raw.columns if c != "row_no"]
    before = null_counts(raw, cols).first()
    after = null_counts(result.table, cols).first()
    rows = []
    for c in cols:
        rows.append((table, c, int(before[c]), int(after[c]), result.strategies.get(c, "none"),
                     _fill_text(result.fill_values.get(c)), result.rows_before, result.rows_after))
    return rows


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the holder and medical tables: nulls before and after, strategy, fill value."""
    rows = _report_rows(spark, data_dir, "policyholders", clean_holders_result(spark, data_dir))
    rows += _report_rows(spark, data_dir, "medical_profiles", clean_medical_result(spark, data_dir))
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning changed per table, plus physical row and sheet counts per workbook.

    The cleaned holder and medical tables and the per-column report are written to the
    output folder as ``clean_policyholders``, ``clean_medical_profiles`` and ``cleaning_report``.
    """
    from lapsewise.sources.workbook import sheet_row_counts

    schema = StructType([
        StructField("table_name", StringType()), StructField("rows_before", LongType()),
        StructField("rows_after", LongType()), StructField("duplicates_removed", LongType()),
        StructField("nulls_before", LongType()), StructField("nulls_after", LongType()),
        StructField("n_sheets", LongType()),
    ])
    from lapsewise.session import output_path

    rows, report = [], []
    for table, result in (
        ("policyholders", clean_holders_result(spark, data_dir)),
        ("medical_profiles", clean_medical_result(spark, data_dir)),
    ):
        result.table.write.mode("overwrite").parquet(output_path(spark, f"clean_{table}"))
        report += _report_rows(spark, data_dir, table, result)
        raw = read_table(spark, data_dir, table)
        cols = [c for c in raw.columns if c != "row_no"]
        nb = null_counts(raw, cols).first()
        na = null_counts(result.table, cols).first()
        rows.append((table, result.rows_before, result.rows_after, result.rows_before - result.rows_after,
                     sum(int(nb[c]) for c in cols), sum(int(na[c]) for c in cols), None))
    spark.createDataFrame(report, _REPORT_SCHEMA).write.mode("overwrite").parquet(
        output_path(spark, "cleaning_report"))
    tables = spark.createDataFrame(rows, schema)
    books = (
        sheet_row_counts(read_table(spark, data_dir, "sheet_cells"))
        .groupBy("workbook")
        .agg(F.sum("n_rows").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("n_sheets"))
        .select(
            F.col("workbook").alias("table_name"), F.col("n").alias("rows_before"), F.col("n").alias("rows_after"),
            F.lit(None).cast("long").alias("duplicates_removed"), F.lit(None).cast("long").alias("nulls_before"),
            F.lit(None).cast("long").alias("nulls_after"), "n_sheets",
        )
    )
    return tables.unionByName(books)


def impute_medical_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every medical gap takes its column's exact median (0 when all missing), as doubles."""
    medical = read_table(spark, data_dir, "medical_profiles")
    medians = column_medians(medical, MEDICAL_COLS)
    fills = {c: (medians[c] if medians[c] is not None else 0.0) for c in MEDICAL_COLS}
    return fill_columns(medical, fills, cast_double=MEDICAL_COLS)


def impute_holder_text_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder text gaps take the column's most frequent value ('unknown' when all missing)."""
    holders = read_table(spark, data_dir, "policyholders").select("row_no", *HOLDER_TEXT_COLS)
    modes = column_modes(holders, HOLDER_TEXT_COLS)
    fills = {c: (modes[c] if modes[c] is not None else "unknown") for c in HOLDER_TEXT_COLS}
    return fill_columns(holders, fills)


def smoker_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw smoker answer (null included), its numeric flag and frequency."""
    holders = read_table(spark, data_dir, "policyholders").select("smoker")
    counts = holders.groupBy("smoker").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("smoker", to_binary("smoker").alias("flag"), F.col("n_rows").cast("long"))


def plan_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan-sheet column: rows that parse as decimal numbers and the numeric vote."""
    plans = read_table(spark, data_dir, "plan_sheet")
    cols = [c for c in plans.columns if c != "row_no"]
    wide = plans.agg(
        F.count(F.lit(1)).alias("_lw_n"),
        *[F.count_if(trim_ws(F.col(c)).rlike(DECIMAL_PATTERN)).alias(c) for c in cols],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("_lw_n", f"stack({len(cols)}, {stack}) as (column_name, n_parsed)")
    return long.select(
        "column_name",
        F.col("_lw_n").cast("long").alias("n_rows"),
        F.col("n_parsed").cast("long"),
        (F.col("n_parsed") / F.col("_lw_n")).alias("parse_share"),
        (F.col("n_parsed") / F.col("_lw_n") > F.lit(NUMERIC_VOTE)).alias("is_numeric"),
    )


def plan_numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric plan fields as doubles; missing or unreadable values become 0."""
    plans = read_table(spark, data_dir, "plan_sheet")
    return plans.select("row_no", *[to_number(c).alias(c) for c in PLAN_NUMERIC_COLS])


def minmax_scale_risk_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled raw fields in long form (table, row, column, scaled)."""
    from lapsewise.operators.cleaning import minmax_scale

    parts = []
    for table, cols in (
        ("policyholders", ("age", "income_lpa")),
        ("medical_profiles", ("premiumprice",)),
        ("plan_sheet", ("monthly_premium",)),
    ):
        df = read_table(spark, data_dir, table)
        nums = df.select("row_no", *[to_number(c, dtype=df.schema[c].dataType).alias(c) for c in cols])
        scaled, _ = minmax_scale(nums, cols)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            scaled.selectExpr(f"'{table}' as table_name", "row_no", f"stack({len(cols)}, {stack}) as (column_name, scaled)")
        )
    return _union(parts)


_INVENTORY_SCHEMA = StructType([
    StructField("source_name", StringType()), StructField("format", StringType()),
    StructField("present", BooleanType()), StructField("n_rows", LongType()),
    StructField("n_columns", LongType()), StructField("n_sheets", LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named source: present or missing, and its shape when present. One job counts all sources."""
    manifest = read_table(spark, data_dir, "source_manifest").collect()  # a short list of sources
    missing, present = [], []
    for m in manifest:
        name, fmt, table = m["source_name"], m["format"], m["table_name"]
        if table is None or not _exists(spark, table_path(data_dir, table)):
            missing.append((name, fmt, False, None, None, None))
            continue
        df = spark.read.parquet(table_path(data_dir, table))
        n_rows, n_sheets = F.count(F.lit(1)), F.lit(1 if fmt == "xlsx" else None)
        n_columns = F.lit(len([c for c in df.columns if c != "row_no"]))
        if fmt == "xlsx" and table == "sheet_cells":
            n_rows = F.count_distinct(F.when(F.col("row_r").isNotNull(), F.struct("workbook", "sheet", "row_r")))
            n_sheets, n_columns = F.count_distinct("workbook", "sheet"), F.lit(None)
        values = (F.lit(name), F.lit(fmt), F.lit(True), n_rows, n_columns, n_sheets)
        present.append(df.agg(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, _INVENTORY_SCHEMA)]))
    return _union([spark.createDataFrame(missing, _INVENTORY_SCHEMA), *present])
