"""Chain-wide estimates for capacity planning, computed from bounded-size summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from tillbook.functions.dates import month_start, weekday_from_sunday
from tillbook.schemas import DAY, SERIES_KEY
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["approx_product_counts", "approx_quantity_quantiles", "approx_best_sellers"]

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate positive-quantity sales into a monthly row count and HyperLogLog sketch of distinct products."""
    return (
        sales.filter(col("quantity") > 0)
        .groupBy(month_start(DAY).alias("sale_month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )


def merge_sketches_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_monthly_sketches` into monthly, yearly and overall estimates."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    month = col("sale_month")
    periods = array(
        build_period("month", month),
        build_period("year", trunc(month, "year")),
        build_period("total", lit(None)),
    )
    return (
        sketches.select("row_count", "sketch", inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
        )
    )


def approx_product_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products sold per month, per year and overall.

    The monthly sketches are stored so that other periods can be estimated without rescanning sales.
    """
    sketches = build_monthly_sketches(Inputs(spark, source).read("daily_items_sale"))
    return merge_sketches_by_period(
        Warehouse(spark, target).publish("product_sketches", sketches)
    )


def approx_quantity_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily product quantities by category and weekday."""
    estimates = percentile_approx(
        "quantity", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        Inputs(spark, source)
        .read("daily_items_sale")
        .groupBy("category_name", weekday_from_sunday(DAY).alias("sale_dow"))
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find the items that make up at least `min_percent` of all units sold across the chain.

    Partial aggregation before the shuffle costs no more than a sketch would, so the results
    are exact sums with no approximation error.
    """
    sales = Inputs(spark, source).read("daily_items_sale").filter(col("quantity") > 0)
    item_totals = sales.groupBy("item_name").agg(
        F.sum("quantity").alias("units_estimate")
    )
    with_total = item_totals.withColumn(
        "total_units", item_totals.agg(F.sum("units_estimate")).scalar()
    )
    return with_total.filter(
        col("units_estimate") * 100 >= col("total_units") * min_percent
    )
