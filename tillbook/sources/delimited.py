"""Parsing of delimited files whose delimiter and layout vary from file to file.

Spark's CSV reader supports one delimiter and column order per scan, and it tolerates malformed quoting
that we must reject. Instead, each file is loaded as one binary row and split into records and cells
with built-in string functions, which handles any mix of layouts in a single pass without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    col,
    concat,
    get,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.text import BYTE_ORDER_MARK, null_if_missing

# Supported delimiters and their names. Earlier entries take precedence in a tie.
DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}

# `%1$s` is a placeholder for the escaped delimiter. Possessive quantifiers keep
# matching linear and non-recursive for files of any length.
_CELL = r'(?:"(?:[^"]+|"")*+"|(?!")(?:[^%1$s\r\n]+|\r(?!\n))*+)'
_RECORD = rf"{_CELL}(?:%1$s{_CELL})*+"
_RECORD_OR_REST = rf"({_RECORD}(?=\r?\n)|(?s:.+))(?:\r?\n)?"
_NEXT_CELL = rf"%1$s({_CELL})"


def escape_delimiter(delimiter: Column) -> Column:
    """Escape a non-alphanumeric delimiter for use in a regular expression."""
    return concat(lit("\\"), delimiter)


def _build_pattern(template: str) -> Column:
    return replace(lit(template), lit("%1$s"), escape_delimiter(col("delimiter")))


def most_frequent_delimiter(header_line: Column) -> Column:
    """Return the delimiter from `DELIMITERS` that occurs most often in the header line."""
    candidates = [
        struct(
            length(replace(header_line, lit(delimiter))).alias("rest"),
            lit(rank).alias("rank"),
            lit(delimiter).alias("delimiter"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    ]
    return array_min(array(*candidates))["delimiter"]


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Assumes valid quoting."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _split_raw_cells(record: Column) -> Column:
    delimiter = col("delimiter")
    quote_aware_split = regexp_extract_all(
        concat(delimiter, record), _build_pattern(_NEXT_CELL)
    )
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, escape_delimiter(delimiter))
    )


def _extract_records(text: Column) -> Column:
    """Split text into an array of non-empty records.

    A record with malformed quoting and all text after it become a single final element. Unlike a
    valid record, that element ends with a newline.
    """
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    quote_aware_split = regexp_extract_all(
        concat(text, lit("\r\n")), _build_pattern(_RECORD_OR_REST)
    )
    return array_remove(
        when(text.contains('"'), quote_aware_split).otherwise(lines), ""
    )


def split_files(
    files: DataFrame,
    detect_delimiter: Callable[[Column], Column] = most_frequent_delimiter,
) -> DataFrame:
    """Replace `content` with `delimiter`, `header` (unquoted cells) and `body` (raw records).

    `header` and `body` are null for unreadable files: invalid UTF-8, no header, or malformed
    quoting. `detect_delimiter` receives the first non-empty line.
    """
    raw = col("content").cast("string")
    text = col("_text")
    records = col("_records")
    without_bom = when(raw.startswith(BYTE_ORDER_MARK), substr(raw, lit(2))).otherwise(
        raw
    )
    is_readable = ~try_element_at(records, lit(-1)).endswith("\n")
    return (
        files.withColumn("_text", when(is_valid_utf8(raw), without_bom))
        .withColumn("_header_line", regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*+)", 1))
        .withColumn("delimiter", detect_delimiter(col("_header_line")))
        .withColumn("_records", _extract_records(text))
        .withColumns(
            {
                "header": when(
                    is_readable, transform(_split_raw_cells(get(records, 0)), unquote)
                ),
                "body": when(is_readable, F.slice(records, 2, array_size(records))),
            }
        )
        .drop("content", "_text", "_header_line", "_records")
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode `body` into one row per record, with `record_no` and raw (still quoted) `cells`.

    A file with no records yields one row with both columns null, so that it can be reported.
    """
    return (
        files.select("*", posexplode_outer("body").alias("_position", "_record"))
        .withColumns(
            {
                "record_no": col("_position").cast("bigint") + 1,
                "cells": _split_raw_cells(col("_record")),
            }
        )
        .drop("body", "_position", "_record")
    )


def parse_text_records(files: DataFrame) -> DataFrame:
    """Parse all readable files into records of string `cells`, padded with nulls to the header width."""
    with_width = (
        split_files(files).withColumn("_width", array_size("header")).drop("header")
    )
    cell_count = array_size("cells")
    padding = array_repeat(lit(None).cast("string"), col("_width") - cell_count)
    delimiter_names = map_from_arrays(
        lit(list(DELIMITERS)), lit(list(DELIMITERS.values()))
    )
    return (
        split_records(with_width)
        .filter(col("record_no").isNotNull())
        .withColumns(
            {
                "delimiter": delimiter_names[col("delimiter")],
                "cell_count": cell_count,
                "cells": concat(
                    transform("cells", lambda cell: null_if_missing(unquote(cell))),
                    padding,
                ),
            }
        )
        .drop("_width")
    )
