"""Unpivoting of wide-format sales sheets with one column per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    struct,
    transform,
    try_element_at,
    when,
)

from tillbook.functions.dates import parse_day
from tillbook.functions.numbers import parse_quantity
from tillbook.functions.text import null_if_missing, strip, variation_or_default
from tillbook.operators.cleaning import NAME_FIELDS
from tillbook.operators.headers import map_headers
from tillbook.schemas import CLEAN_SALES, DAY
from tillbook.sources.delimited import split_files, split_records, unquote


def _cell(column_no: Column) -> Column:
    return null_if_missing(unquote(try_element_at("cells", column_no)))


def unpivot_sheets(uploads: DataFrame) -> DataFrame:
    """Unpivot sheets to one row per record and date column, without a shuffle. Skips records with no item name.

    A sheet is a readable upload with an item column and no sale date or timestamp column. Non-numeric
    cells become 0 and values that overflow become null. Rows are not deduplicated or aggregated.
    """
    column_of = col("column_of")
    is_sheet = column_of["item_name"].isNotNull() & column_of[DAY].isNull()
    headers = transform(
        "header",
        lambda text, i: struct((i + 1).alias("column_no"), parse_day(text).alias(DAY)),
    )
    sheets = map_headers(split_files(uploads)).select(
        "upload_id",
        "shop_id",
        "delimiter",
        "column_of",
        F.filter(headers, lambda header: header[DAY].isNotNull()).alias("day_columns"),
        when(is_sheet, col("body")).alias("body"),
    )
    day_cells = transform(
        "day_columns",
        lambda column: column.withField("text", _cell(column["column_no"])),
    )
    records = split_records(sheets).select(
        "upload_id",
        "record_no",
        "shop_id",
        *(strip(_cell(column_of[name])).alias(name) for name in NAME_FIELDS),
        variation_or_default(_cell(column_of["variation_id"])).alias("variation_id"),
        day_cells.alias("day_cells"),
    )
    return (
        records.select("*", inline(when(isnotnull("item_name"), col("day_cells"))))
        .withColumn("quantity", parse_quantity(col("text"))["units"])
        .select("upload_id", "record_no", "column_no", *CLEAN_SALES)
    )
