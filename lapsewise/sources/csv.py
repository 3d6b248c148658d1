"""CSV sources and sinks with declared schemas and explicit missing-value tokens."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lapsewise.functions.text import normalize_name_py

# Field texts read as missing, exactly as written (case matters).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180 quoting, and white space kept as it is on both sides.
_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvParseError(ValueError):
    """A CSV file exists but its content does not fit the declared schema."""


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header, every field as text, no inference scan.

    With ``multiline`` quoted fields may hold line breaks; such files can't be split, so each is read by one task. All
    files of a folder must have the same header. A missing path raises ``FileNotFoundError``; malformed lines fail the job.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).options(mode="FAILFAST", multiLine=multiline)
    try:
        names = reader.csv(path).columns
        schema = StructType([StructField(c, StringType(), True) for c in names])
        return reader.schema(schema).option("enforceSchema", "false").csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"CSV source not found: {path}") from exc
        raise CsvParseError(f"CSV source unreadable: {path}: {exc}") from exc


def by_strict_names(df: DataFrame, source: str) -> DataFrame:
    """Rename every column to its strict name; two columns with the same one are an error."""
    names = [normalize_name_py(c) for c in df.columns]
    if twice := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"columns of {source} collide after normalisation: {', '.join(twice)}")
    return df.toDF(*names)


def csv_scan(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read a CSV with a declared schema; the usual missing-value tokens become null.

    Columns are found by the strict form of their header, in any order; one that is missing, or two with the same
    name, are an error, and further ones are left out. Fields are read as text (byte for byte, white space kept), tokens in
    ``MISSING_TOKENS`` become null, and the rest is cast to the declared types. A
    value that does not fit its type fails the job with a parse error.
    """
    raw = by_strict_names(read_csv_text(spark, path, multiline), path)
    if missing := [n for n in schema.fieldNames() if n not in raw.columns]:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    exprs = []
    for f in schema.fields:
        text = F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name))
        if isinstance(f.dataType, StringType):
            exprs.append(text.alias(f.name))
            continue
        typed = text.try_cast(f.dataType)
        exprs.append(
            F.when(text.isNotNull() & typed.isNull(),
                   F.raise_error(F.concat(F.lit(f"CSV parse error in column {f.name}: "), text)).cast(f.dataType))
            .otherwise(typed)
            .alias(f.name)
        )
    return raw.select(*exprs)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, RFC 4180 quoting, null as an empty field and microsecond timestamps."""
    (
        df.write.mode("overwrite")
        .options(**_TEXT_OPTIONS)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
