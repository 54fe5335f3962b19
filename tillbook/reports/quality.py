"""Data quality checks on the sales table: coverage, key violations, outliers and enrichment errors."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    median,
    row_number,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.operators.constraints import find_key_violations
from tillbook.operators.enrichment import label_local_events, label_national_holidays
from tillbook.operators.merge import get_shop_days
from tillbook.operators.weather import is_weather_missing
from tillbook.schemas import DAY, FLAGS, SALES_KEY, SERIES_KEY, SHOP_DAY, WEATHER
from tillbook.sources.inputs import Inputs

__all__ = [
    "trading_days",
    "trading_spans",
    "key_audit",
    "enrichment_audit",
    "missing_sale_days",
    "quantity_outliers",
]


def trading_days(spark: SparkSession, source: str) -> DataFrame:
    """List each shop's days with sales, numbered chronologically. A full backfill covers these days."""
    shop_days = get_shop_days(Inputs(spark, source).read("daily_items_sale"))
    return shop_days.withColumn(
        "day_no", row_number().over(Window.partitionBy("shop_id").orderBy(DAY))
    )


def trading_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each shop's first and last sale date and its number of days with sales."""
    shop_days = get_shop_days(Inputs(spark, source).read("daily_items_sale"))
    return shop_days.groupBy("shop_id").agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        count("*").alias("day_count"),
    )


def key_audit(spark: SparkSession, source: str) -> DataFrame:
    """List sales keys that are duplicated or contain nulls, in the sales table and the raw batches.

    A violation in the sales table blocks every merge. Violations in the batches are resolved by the merge.
    """
    inputs = Inputs(spark, source)

    def find_violations(table: str) -> DataFrame:
        return find_key_violations(inputs.read(table), SALES_KEY).select(
            lit(table).alias("table_name"), "*"
        )

    return find_violations("daily_items_sale").unionByName(
        find_violations("batch_rows")
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return (count(name) > 0) & (
        (count(name) < count("*")) | (F.min(name) != F.max(name))
    )


def enrichment_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure, per shop and month, how much enrichment is missing, inconsistent within a day, or incorrect."""
    inputs = Inputs(spark, source)
    daily_stats = (
        inputs.read("daily_items_sale")
        .groupBy(SHOP_DAY)
        .agg(
            count("*").alias("rows"),
            count_if(is_weather_missing()).alias("rows_without_weather"),
            reduce(or_, map(_has_multiple_values, WEATHER | FLAGS)).alias("uneven"),
            *(
                count_if(col(name) == value).alias(f"{name}_{value}")
                for name in FLAGS
                for value in (0, 1)
            ),
        )
    )
    labelled = label_local_events(
        label_national_holidays(daily_stats),
        inputs.read("shops"),
        inputs.read("local_events"),
    )

    def count_mismatches(name: str) -> Column:
        match_count = when(col(name) == 1, col(f"{name}_1")).otherwise(col(f"{name}_0"))
        return F.sum(col("rows") - match_count)

    return labelled.groupBy("shop_id", month_start(DAY).alias("sale_month")).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("day_count"),
        F.sum("rows_without_weather").alias("rows_without_weather"),
        count_if("uneven").alias("uneven_days"),
        count_mismatches("is_holiday").alias("wrong_holiday_rows"),
        count_mismatches("is_local_event").alias("wrong_event_rows"),
    )


def missing_sale_days(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each shop's sale dates, up to the table's latest date, to help identify missing uploads."""
    sales = Inputs(spark, source).read("daily_items_sale")
    max_date = sales.agg(F.max(DAY)).scalar()
    days = get_shop_days(sales).withColumn(
        "next_day", lead(DAY).over(Window.partitionBy("shop_id").orderBy(DAY))
    )
    gaps = days.withColumn("gap_end", coalesce(date_sub("next_day", 1), max_date))
    return gaps.filter(col("gap_end") > col(DAY)).select(
        "shop_id",
        date_add(DAY, 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", DAY).alias("gap_days"),
        col("next_day").isNull().alias("still_open"),
    )


def quantity_outliers(
    spark: SparkSession, source: str, *, min_rows: int = 14, max_score: float = 6.0
) -> DataFrame:
    """Find quantity outliers for each product using the median absolute deviation (MAD).

    A product has at most one row per day, so the date range bounds the memory each median needs.
    """
    sales = (
        Inputs(spark, source).read("daily_items_sale").select(*SALES_KEY, "quantity")
    )
    window = Window.partitionBy(SERIES_KEY)
    deviation = col("quantity") - col("median_quantity")
    return (
        sales.withColumns(
            {
                "rows": count("*").over(window),
                "median_quantity": median("quantity").over(window),
            }
        )
        .filter(col("rows") >= min_rows)
        .withColumn("median_deviation", median(F.abs(deviation)).over(window))
        .withColumn("score", deviation / greatest("median_deviation", lit(1.0)))
        .filter(F.abs("score") > max_score)
        .drop("rows")
    )
