"""Parquet and spreadsheet-friendly CSV readers and writers.

The CSV format is the one spreadsheet software opens without an import
wizard: UTF-8 with a byte-order mark, ';' as separator, a header line, '"'
quoting with doubled inner quotes, values never trimmed, null as an empty
unquoted field and the empty string as "".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"
EXCEL_SEPARATOR = ";"
# A value never found in the data, used as the CSV reader's null marker so
# that only unquoted empty fields read as null.
_UNUSED_NULL_MARKER = "\u0001"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Snappy-compressed Parquet. An existing ``path`` is an error unless the
    caller asks for another save mode."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def _csv_writer(df: DataFrame, sep: str):
    return (
        df.write.option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
    )


def write_excel_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as spreadsheet CSV under the folder ``path``.

    The byte-order mark is placed before the first column name, so every part
    file, even an empty one, starts with it and carries its own header.
    ``single_file`` gives one part (one task writes it; use it for modest
    results).
    """
    if not df.columns:
        raise ValueError("cannot write a frame with no columns")
    first = df.columns[0]
    if any(ch in first for ch in ('"', EXCEL_SEPARATOR, "\n", "\r")) or first.startswith(" "):
        raise ValueError(f"first column name {first!r} would need quoting")
    out = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    if single_file:
        out = out.repartition(1)
    _csv_writer(out, EXCEL_SEPARATOR).mode(mode).csv(path)


def read_excel_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read spreadsheet CSV written by :func:`write_excel_csv` losslessly."""
    return (
        spark.read.schema(schema)
        .option("sep", EXCEL_SEPARATOR)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _UNUSED_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_plain_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated CSV with a header, quoting as above, no byte-order mark."""
    _csv_writer(df, ",").mode(mode).csv(path)


def csv_options() -> dict[str, str]:
    """Options that parse one comma-separated line as written above."""
    return {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": _UNUSED_NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
