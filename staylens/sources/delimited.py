"""Delimited text in and out, as the scraper's exports arrive and reports leave.

Exports are tab-separated with a header line, no quoting at all, and copies of
the header line repeated inside the file. Reports leave as one CSV or TSV file
with a header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_header(spark: SparkSession, path: str, sep: str = "\t") -> list[str]:
    """Column names from the first line of a delimited export."""
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"{path} is empty")
    return first[0].split(sep)


def export_lines(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Every data line of an unquoted delimited export whole, with its ``fields``.

    Lines equal to the file's first are headers and are dropped wherever they occur, as are
    blank lines. ``accepted`` tells whether a line has as many fields as the header.
    """
    names = read_header(spark, path, sep)
    lines = spark.read.text(path).where((F.col("value") != "") & (F.col("value") != sep.join(names)))
    fields = F.split("value", re.escape(sep), -1)
    return lines.select(F.col("value").alias("line"), fields.alias("fields"), (F.size(fields) == len(names)).alias("accepted"))


def fields_as_columns(lines: DataFrame, names: Sequence[str], sep: str = "\t") -> DataFrame:
    """The ``fields`` of lines as text columns: '' where a line is short, and what a long
    line has left over stays, with its separators, in the last column."""
    last = len(names) - 1
    rest = F.array_join(F.slice("fields", last + 1, F.greatest(F.size("fields") - last, F.lit(0))), sep)
    fields = [F.coalesce(F.get("fields", F.lit(at)), F.lit("")) for at in range(last)]
    return lines.select(*[field.alias(name) for field, name in zip([*fields, rest], names)])


def read_delimited_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                        sep: str = "\t") -> DataFrame:
    """Every data line of an unquoted delimited export as all-text columns.

    Quote characters and backslashes are ordinary text, empty fields become
    '', and every line equal to the header is dropped wherever it occurs.
    Blank lines are skipped. No field is lost: a short line is padded with '' and the last
    column takes all that a long line has left. Column names come from ``columns`` or, when
    omitted, from the file's first line.
    """
    names = list(columns) if columns is not None else read_header(spark, path, sep)
    return fields_as_columns(export_lines(spark, path, sep), names, sep)


def write_report(df: DataFrame, path: str, sep: str = ",", order: Sequence[str] | None = None,
                 single_file: bool = True) -> None:
    """Write a result as delimited text with a header.

    Small results go to one file (``single_file``); a table that grows with
    the data is written by every task in parallel as part files, each with
    its own header, which ``read_report`` reads back as one table. Fails when
    ``path`` exists. Values holding the separator, quotes or line
    breaks are quoted, with quotes doubled, and outer spaces are kept; NULL is
    written as an empty field and a blank value as ``""``. ``read_report`` gives
    all of them back unchanged. Only the write is done by one task: the rows are
    computed in parallel and sent to it.
    """
    out = df.repartition(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read back a file written by ``write_report`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        # Any name for NULL but the blank text keeps the two apart.
        .option("nullValue", "\0")
        .csv(path)
    )
