"""Read a folder of .xlsx workbooks into the cell and shared-string tables.

A workbook is a zip archive, so it cannot be split: each file is one task, and a folder
of many workbooks is read in parallel. Inside a task the sheet XML is streamed with
``iterparse`` and cells are emitted in bounded batches, so a large sheet never sits in
memory as a tree.
"""

from __future__ import annotations

import io
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.ordering import with_position
from lapsewise.session import stage

# The parser runs in Python workers; ship its code with the task so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_BATCH = 50_000
_PARSED = (
    "kind string, workbook string, sheet string, row_r long, cell_ref string, cell_type string, "
    "raw string, string_idx long, text string, seq long"
)


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS}t"))


def _parse_workbook(name: str, content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = zf.namelist()
        if "xl/sharedStrings.xml" in names:
            with zf.open("xl/sharedStrings.xml") as fh:
                idx = 0
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag == f"{_NS}si":
                        yield {"kind": "string", "workbook": name, "string_idx": idx, "text": _text_of(el)}
                        idx += 1
                        el.clear()
        seq = 0
        for sheet in sorted(n for n in names if n.startswith("xl/worksheets/sheet")):
            rows_seen = 0
            with zf.open(sheet) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag != f"{_NS}row":
                        continue
                    rows_seen += 1
                    r = el.attrib.get("r")
                    row_r = int(r) if r and r.isdigit() else rows_seen
                    cells = el.findall(f"{_NS}c")
                    if not cells:
                        yield {"kind": "cell", "workbook": name, "sheet": sheet, "row_r": row_r, "seq": seq}
                        seq += 1
                    for c in cells:
                        ctype = c.attrib.get("t")
                        v = c.find(f"{_NS}v")
                        raw = v.text if v is not None else None
                        if ctype == "inlineStr":
                            inline = c.find(f"{_NS}is")
                            raw = _text_of(inline) if inline is not None else raw
                        yield {"kind": "cell", "workbook": name, "sheet": sheet, "row_r": row_r,
                               "cell_ref": c.attrib.get("r"), "cell_type": ctype, "raw": raw, "seq": seq}
                        seq += 1
                    el.clear()
            if rows_seen == 0:
                yield {"kind": "cell", "workbook": name, "sheet": sheet, "seq": seq}
                seq += 1


def _parse_partition(batches: Iterator[pd.DataFrame], base: str) -> Iterator[pd.DataFrame]:
    cols = [c.split(" ")[0] for c in _PARSED.split(", ")]

    def frame(records: list[dict]) -> pd.DataFrame:
        # objects, so that a column without any value stays text
        return pd.DataFrame([[r.get(c) for c in cols] for r in records], columns=cols, dtype=object)

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path[len(base):].lstrip("/") if base and path.startswith(base) else path
            out = []
            for rec in _parse_workbook(name, content):
                out.append(rec)
                if len(out) >= _BATCH:
                    yield frame(out)
                    out = []
            if out:
                yield frame(out)


def read_xlsx_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """``(sheet_cells, sheet_strings)`` for every workbook under ``folder``.

    Workbook names are paths relative to ``folder``; ``cell_id`` rises in document
    order within each workbook, and string ids number each workbook's list.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content")
    )
    base = spark._jvm.org.apache.hadoop.fs.Path(folder).makeQualified(
        spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(),
        None,
    ).toString().rstrip("/") + "/"
    parsed = stage(files.mapInPandas(lambda it: _parse_partition(it, base), _PARSED), "xlsx-parsed")
    books, _ = with_position(parsed.select("workbook").distinct(), "workbook", out="book_no")
    keyed = parsed.join(books, "workbook")
    uid = (F.col("book_no") * F.lit(1 << 32) + F.col("seq")).cast("long")
    cells = keyed.where(F.col("kind") == "cell").select(
        uid.alias("cell_id"), "workbook", "sheet", "row_r", "cell_ref", "cell_type", "raw"
    )
    strings = keyed.where(F.col("kind") == "string").select(
        (F.col("book_no") * F.lit(1 << 32) + F.col("string_idx")).cast("long").alias("string_id"),
        "workbook", "string_idx", "text",
    )
    return cells, strings
