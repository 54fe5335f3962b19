"""Mapping of file headers to sales record fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
    str_to_map,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillbook.functions.text import clean_header
from tillbook.schemas import DAY

# Normalized header aliases accepted for each field.
ACCEPTED_HEADERS = {
    DAY: ["sale_day_manual", "sale_date", "order_date", "date"],
    "item_name": ["item_name", "name", "item"],
    "item_variation_name": [
        "item_variation_name",
        "item_variation",
        "variation_name",
        "variation",
    ],
    "category_name": ["category_name", "category", "cat_name"],
    "variation_id": ["variation_id", "item_variation_id", "sku"],
    "quantity": ["quantity", "qty"],
}
REQUIRED_FIELDS = [DAY, "item_name", "quantity"]

# Sale timestamp header, used as a fallback when a file has no date column.
INSTANT_HEADER = "created_at"


def _field_for_header(name: Column) -> Column:
    pairs = ",".join(
        f"{header}:{field}"
        for field, headers in ACCEPTED_HEADERS.items()
        for header in headers
    )
    return try_element_at(str_to_map(lit(pairs)), name)


def _column_index_for_field(field: str) -> Column:
    """Return the 1-based index of the rightmost column for `field`; identical headers use their first occurrence."""
    positions = zip_with(
        "header",
        "header_fields",
        lambda raw, mapped: when(mapped == field, array_position("header", raw)),
    )
    return array_max(positions).cast("int")


def _count_accepted_headers(headers_col: str) -> Column:
    accepted = F.filter(
        headers_col, lambda _, index: get("_accepted", index).isNotNull()
    )
    return array_size(array_distinct(accepted))


def map_headers(files: DataFrame) -> DataFrame:
    """Resolve each file's column mapping from its `header`, using only that file's row.

    Adds `clean_headers` and `header_fields` (one entry per header cell), `column_of` (a struct of
    each field's 1-based column index), `day_is_instant`, `missing_fields`, and `header_clash` (whether
    two different raw headers normalize to the same accepted name). Unreadable files get nulls.
    """

    def apply_timestamp_fallback(name: Column, field: Column) -> Column:
        return when(col("day_is_instant") & (name == INSTANT_HEADER), DAY).otherwise(
            field
        )

    missing = [
        when(col("column_of")[field].isNull(), field) for field in REQUIRED_FIELDS
    ]
    return (
        files.withColumn("clean_headers", transform("header", clean_header))
        .withColumn("_accepted", transform("clean_headers", _field_for_header))
        .withColumn("day_is_instant", array_position("_accepted", DAY) == 0)
        .withColumn(
            "header_fields",
            zip_with("clean_headers", "_accepted", apply_timestamp_fallback),
        )
        .withColumn(
            "column_of",
            struct(
                *(
                    _column_index_for_field(field).alias(field)
                    for field in ACCEPTED_HEADERS
                )
            ),
        )
        .withColumns(
            {
                "missing_fields": when(
                    col("header").isNotNull(), array_compact(array(*missing))
                ),
                "header_clash": _count_accepted_headers("header")
                > _count_accepted_headers("clean_headers"),
            }
        )
        .drop("_accepted")
    )


def explode_headers(mapped_files: DataFrame) -> DataFrame:
    """Explode `map_headers` output to one row per header cell, with its field and whether the column is read."""
    cells = arrays_zip("header", "clean_headers", "header_fields")
    chosen = array_compact(
        array(*(col("column_of")[field] for field in ACCEPTED_HEADERS))
    )
    column_no = col("place") + 1
    return mapped_files.select(
        "upload_id", chosen.alias("chosen"), posexplode(cells).alias("place", "cell")
    ).select(
        "upload_id",
        column_no.alias("column_no"),
        col("cell.header").alias("raw_header"),
        col("cell.clean_headers").alias("clean_header"),
        col("cell.header_fields").alias("field"),
        array_contains("chosen", column_no).alias("chosen"),
    )
