"""Reading and writing text corpora as Parquet, CSV or JSON Lines.

Reads always use a declared schema and fail on the first malformed record
(``FAILFAST``) instead of silently nulling fields.  CSV is read as
multi-line records, so quoted text with commas, quotes and line breaks comes
back byte for byte; the writers quote and escape accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json")

# CSV options shared by the writer and the reader so text round-trips: RFC
# 4180 quoting (a quote inside text is doubled), records may span lines, and
# an empty string is written as "" while null is written as nothing, and
# white space around text is kept (Spark's CSV writer trims it by default).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "encoding": "UTF-8", "emptyValue": '""', "nullValue": None,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A field value that stands for null when reading CSV; NUL never occurs in
# text, so no real field is mistaken for null.
CSV_NO_NULL_TOKEN = "\u0000"


def _schema(schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_corpus(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read a corpus in ``fmt`` (parquet, csv or json for JSON Lines) with the
    given schema (StructType or DDL string); a malformed record fails the
    read."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown corpus format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.schema(_schema(schema))
    if fmt == "csv":
        opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None and k != "emptyValue"}
        # Only an unquoted empty field is null; a quoted "" stays an empty
        # string (by default Spark would read both as null).
        reader = reader.options(**opts).option("nullValue", CSV_NO_NULL_TOKEN) \
            .option("emptyValue", "").option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("encoding", "UTF-8")
    rows = reader.format(fmt).load(path)
    if fmt == "parquet":
        return rows
    # Text formats only parse the columns that a query uses.  This filter, which always
    # holds, uses them all, so that a malformed field fails every query.
    return rows.where(F.hash(*rows.columns) >= -2**31)


def write_corpus(df: DataFrame, path: str, fmt: str) -> None:
    """Write a corpus so that ``read_corpus`` returns it unchanged; fails if
    the path exists."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown corpus format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None and k != "multiLine"}
        writer = writer.options(**opts)
    writer.format(fmt).save(path)
