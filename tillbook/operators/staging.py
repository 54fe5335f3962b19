"""Casting and validation of unpivoted sales history, and its promotion from staging to the sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, trim, when

from tillbook.functions.dates import (
    parse_iso_date,
    weekday_from_monday,
    weekday_from_sunday,
)
from tillbook.functions.numbers import parse_integer
from tillbook.functions.text import NO_VARIATION
from tillbook.operators.relational import join_lookup, keep_last
from tillbook.schemas import CLEAN_SALES, DAY, SALES_KEY, STAGING_ROWS

_PRODUCT_NAME = ["shop_id", "item_name", "item_variation_name"]


def _parse_day() -> Column:
    return parse_iso_date(trim(DAY))


def _parse_quantity() -> Column:
    return parse_integer(trim("quantity"))


def _is_blank(column: str) -> Column:
    return coalesce(trim(column), lit("")) == ""


def get_valid_rows(staging: DataFrame) -> DataFrame:
    """Return typed rows with a valid ISO date and a non-negative integer quantity, adding the day of week."""
    typed_rows = staging.select(*STAGING_ROWS).withColumns(
        {DAY: _parse_day(), "quantity": _parse_quantity()}
    )
    valid_rows = typed_rows.filter(col(DAY).isNotNull() & (col("quantity") >= 0))
    return valid_rows.withColumn("sale_dow", weekday_from_monday(DAY))


def find_rule_violations(staging: DataFrame) -> DataFrame:
    """Return the rows rejected by `get_valid_rows`, once per violated `rule`, with the offending `raw_value`."""
    rules = {
        DAY: when(_is_blank(DAY), "day_missing").when(
            _parse_day().isNull(), "day_invalid"
        ),
        "quantity": when(_parse_quantity() >= 0, None)
        .when(_is_blank("quantity"), "quantity_missing")
        .when(_parse_quantity().isNull(), "quantity_invalid")
        .otherwise("quantity_negative"),
    }
    violations = [
        struct(rule.alias("rule"), col(column).alias("raw_value"))
        for column, rule in rules.items()
    ]
    return staging.select(*STAGING_ROWS, inline(array(*violations))).filter(
        col("rule").isNotNull()
    )


def _get_first_variation_ids(sales: DataFrame) -> DataFrame:
    """Return the variation ID with the earliest sale date for each product name, breaking ties by smallest ID."""
    first_days = sales.groupBy(*_PRODUCT_NAME, "variation_id").agg(
        F.min(DAY).alias(DAY)
    )
    first_id = F.min(struct(DAY, "variation_id"))["variation_id"]
    return first_days.groupBy(struct(*_PRODUCT_NAME).alias("product")).agg(
        first_id.alias("variation_id")
    )


def get_rows_to_promote(staged: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the last imported row of `get_valid_rows` output for each key missing from the sales table.

    Sheets have no variation ID, so it is looked up by product name. The join key is a struct,
    which makes the comparison null-safe for variation names.
    """
    with_product = staged.filter(col("item_name").isNotNull()).withColumn(
        "product", struct(*_PRODUCT_NAME)
    )
    with_ids = join_lookup(
        with_product, _get_first_variation_ids(sales), "product", "left"
    ).fillna({"variation_id": NO_VARIATION})
    new_rows = keep_last(with_ids, SALES_KEY, ["row_id"]).join(
        sales, SALES_KEY, "left_anti"
    )
    return new_rows.select(*CLEAN_SALES, weekday_from_sunday(DAY).alias("sale_dow"))
