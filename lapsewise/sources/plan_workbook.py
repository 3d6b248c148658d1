"""The plan workbook as a wide table with its header names as columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.files import list_files
from lapsewise.functions.numeric import DECIMAL_PATTERN
from lapsewise.functions.text import normalize_name, trim_ws
from lapsewise.session import stage
from lapsewise.sources.tables import PLAN_SHEET
from lapsewise.sources.workbook import resolve_cells
from lapsewise.sources.xlsx import read_xlsx_cells

NUMBERS = ("age", "oi", "monthly_premium", "policy_tier_encoded", "provider_type_encoded")


def wide_first_sheets(cells: DataFrame, strings: DataFrame, columns: list[str]) -> DataFrame:
    """The first sheet of every workbook, one row per data row, with the named columns as text.

    A sheet's first row with cells is its header, and columns are found by the strict form of its names; further
    columns are left out. A missing cell gives ''. Colliding or missing names fail the job. A sheet without rows adds none.
    """
    first = cells.groupBy("workbook").agg(F.min("sheet").alias("sheet"))
    resolved = stage(resolve_cells(cells.join(first, ["workbook", "sheet"]), strings)
                     .groupBy("workbook", "row_idx", "col_idx").agg(F.max_by("value", "cell_id").alias("value")), "sheet-values")
    top = resolved.groupBy("workbook").agg(F.min("row_idx").alias("top"))
    header = (resolved.join(top, "workbook").where("row_idx = top")
              .select("workbook", "top", "col_idx", normalize_name(F.col("value")).alias("name")))
    faults = header.groupBy("workbook").agg(F.collect_list("name").alias("names")).select(
        "workbook", (F.size("names") > F.size(F.array_distinct("names"))).alias("collide"),
        F.array_except(F.array(*map(F.lit, columns)), "names").alias("missing")).where("collide OR size(missing) > 0").first()
    if faults:
        what = "colliding column names" if faults["collide"] else f"no column for {', '.join(faults['missing'])}"
        raise ValueError(f"workbook {faults['workbook']} has {what}")
    named = resolved.join(header, ["workbook", "col_idx"]).where("row_idx > top")
    return named.groupBy("workbook", "row_idx").agg(*(
        F.coalesce(F.max(F.when(F.col("name") == c, F.col("value"))), F.lit("")).alias(c) for c in columns)).select(*columns)


def read_plan_workbooks(spark: SparkSession, folder: str, as_text: bool = False) -> DataFrame:
    """All plan rows of the .xlsx files under ``folder``.

    Number columns are read as decimal numbers, null where the text is none; with ``as_text`` they stay text, as the
    feature job takes them. No workbook there is a ``FileNotFoundError``.
    """
    try:
        files = [f for f in list_files(spark, folder) if f.endswith(".xlsx")]
    except Exception as exc:
        if "FileNotFound" not in str(exc):
            raise
        files = []
    if not files:
        raise FileNotFoundError(f"no plan workbook found: {folder}")
    cells, strings = read_xlsx_cells(spark, folder)
    books = cells.agg(F.count_distinct("workbook")).first()[0]
    if books < len(files):
        raise ValueError(f"{len(files) - books} workbooks of {folder} have no sheet")
    plans = wide_first_sheets(cells, strings, PLAN_SHEET.fieldNames())
    number = lambda c: F.when(trim_ws(F.col(c)).rlike(DECIMAL_PATTERN), trim_ws(F.col(c)).try_cast("double"))
    numbers = {} if as_text else {c: number(c) for c in NUMBERS}
    return plans.withColumns({"row_no": F.col("row_no").cast("bigint"), **numbers})
