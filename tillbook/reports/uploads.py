"""Profiling reports on uploaded files, used to validate the cleaning rules against real input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    sha2,
    struct,
    when,
)

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import parse_quantity
from tillbook.functions.text import null_if_missing, strip
from tillbook.operators.cleaning import (
    NAME_FIELDS,
    extract_normalized_records,
    extract_raw_records,
)
from tillbook.operators.headers import ACCEPTED_HEADERS, REQUIRED_FIELDS, map_headers
from tillbook.operators.relational import join_lookup, filter_without_pushdown
from tillbook.schemas import DAY
from tillbook.session import checkpoint_df
from tillbook.sources.delimited import split_files, split_records, unquote
from tillbook.sources.inputs import Inputs

__all__ = [
    "missing_token_usage",
    "padded_names",
    "day_readings",
    "quantity_readings",
    "absent_optional_columns",
    "resent_uploads",
]


def _read_uploads(spark: SparkSession, source: str) -> DataFrame:
    return Inputs(spark, source).read_documents("uploads")


def _count_occurrences(cells: DataFrame, *columns: str | Column) -> DataFrame:
    """Count the cells and distinct uploads in which each value occurs."""
    return cells.groupBy(*columns).agg(
        count("*").alias("cells"), count_distinct("upload_id").alias("uploads")
    )


def missing_token_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count the cells parsed as null, by token. A product literally named `None` would appear here."""
    records = split_records(split_files(_read_uploads(spark, source)))
    cells = records.select("upload_id", explode("cells").alias("cell")).withColumn(
        "token", unquote(col("cell"))
    )
    return _count_occurrences(
        cells.filter(null_if_missing(col("token")).isNull()), "token"
    )


def padded_names(spark: SparkSession, source: str) -> DataFrame:
    """List the item, variation and category names changed by trimming, with their raw and cleaned values."""
    names = extract_normalized_records(_read_uploads(spark, source)).unpivot(
        "upload_id", NAME_FIELDS, "field", "raw_value"
    )
    trimmed = names.withColumn("clean_value", strip(col("raw_value")))
    return _count_occurrences(
        trimmed.filter(col("clean_value") != col("raw_value")),
        "field",
        "raw_value",
        "clean_value",
    )


def day_readings(spark: SparkSession, source: str) -> DataFrame:
    """List each raw value in a day column with its parsed date, or null if it is not a valid date."""
    records = extract_raw_records(_read_uploads(spark, source)).filter(
        ~col("day_is_instant")
    )
    counts = _count_occurrences(records, col(DAY).alias("raw_value"))
    return filter_without_pushdown(counts, isnotnull("raw_value")).withColumn(
        "read_as", parse_day(col("raw_value"))
    )


def quantity_readings(spark: SparkSession, source: str) -> DataFrame:
    """List each raw quantity with its parsed units, or null if it causes the file to be rejected."""
    counts = _count_occurrences(
        extract_raw_records(_read_uploads(spark, source)),
        col("quantity").alias("raw_value"),
    )
    non_null = filter_without_pushdown(counts, isnotnull("raw_value"))
    return non_null.withColumn("reading", parse_quantity(col("raw_value"))).select(
        *counts.columns, "reading.*"
    )


def absent_optional_columns(spark: SparkSession, source: str) -> DataFrame:
    """List the readable uploads that are missing optional columns.

    These files are accepted, but merging them clears the stored names on matching rows, and rows
    without variation IDs are treated as separate products.
    """
    files = map_headers(split_files(_read_uploads(spark, source)))
    optional = (field for field in ACCEPTED_HEADERS if field not in REQUIRED_FIELDS)
    missing = array_compact(
        array(*(when(col("column_of")[field].isNull(), field) for field in optional))
    )
    report = files.select(
        "upload_id",
        "shop_id",
        when(col("header").isNotNull(), missing).alias("absent_fields"),
    )
    return report.filter(array_size("absent_fields") > 0)


def resent_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Find byte-identical duplicates of a shop's earlier uploads. Each reverts any correction made in between."""
    content_key = ["shop_id", "digest"]
    arrival_order = struct("received_at", "upload_id")
    files = checkpoint_df(
        _read_uploads(spark, source).select(
            "upload_id", "shop_id", "received_at", sha2("content", 256).alias("digest")
        )
    )
    originals = files.groupBy(content_key).agg(
        F.min(arrival_order).alias("original"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        files, originals.filter(col("copies") > 1), content_key
    ).filter(arrival_order != col("original"))
    return duplicates.select(
        "upload_id",
        "shop_id",
        "received_at",
        col("original.upload_id").alias("first_upload_id"),
        col("original.received_at").alias("first_received_at"),
    )
