"""Reports on sales volume and how it varies by weekday, weather, holidays and events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions.dates import month_start, weekday_from_sunday
from tillbook.operators.merge import get_shop_days
from tillbook.operators.series import WET_DAY_MM, aggregate_shop_days
from tillbook.operators.shops import with_settings
from tillbook.schemas import DAY, SHOP_DAY
from tillbook.sources.inputs import Inputs

__all__ = [
    "category_sales_totals",
    "top_items_monthly",
    "weekday_demand_profile",
    "weather_demand_effect",
    "holiday_event_uplift",
]

_ITEM = ["shop_id", "item_name"]


def category_sales_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate units sold by month, region and category, with subtotals and a grand total."""
    inputs = Inputs(spark, source)
    shop_totals_df = (
        inputs.read("daily_items_sale")
        .groupBy("shop_id", month_start(DAY).alias("sale_month"), "category_name")
        .agg(F.sum("quantity").alias("units"), count("*").alias("row_count"))
    )
    grain = (
        when(grouping("sale_month") == 1, "total")
        .when(grouping("region") == 1, "month")
        .when(grouping("category_name") == 1, "region")
        .otherwise("category")
    )
    rollup_cols = ["sale_month", "region", "category_name"]
    totals_df = (
        with_settings(shop_totals_df, inputs.read("shops"), "region")
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("units").alias("units"),
            F.sum("row_count").alias("row_count"),
            count_distinct("shop_id").alias("shop_count"),
        )
    )
    return totals_df.select("grain", *rollup_cols, "units", "row_count", "shop_count")


def top_items_monthly(spark: SparkSession, source: str, *, top: int = 5) -> DataFrame:
    """Rank the best-selling items per shop and month, with their share of the shop's monthly units."""
    shop_month_key = ["shop_id", "sale_month"]
    items_df = (
        Inputs(spark, source)
        .read("daily_items_sale")
        .groupBy("shop_id", month_start(DAY).alias("sale_month"), "item_name")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > 0)
    )
    # Compute totals outside the window so Spark can apply the top-N limit in each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(shop_month_key).orderBy(desc("units"), "item_name")
    )
    top_items_df = items_df.withColumn("item_rank", rank).filter(
        F.col("item_rank") <= top
    )
    totals_df = items_df.groupBy(shop_month_key).agg(
        F.sum("units").alias("month_units")
    )
    share = F.col("units") / F.col("month_units")
    return top_items_df.join(totals_df, shop_month_key).select(
        *shop_month_key, "item_rank", "item_name", "units", share.alias("unit_share")
    )


def _totals_by_weekday(measure: Column, agg_func=F.sum) -> Column:
    """Return an array of seven totals of `measure`, one per weekday, starting with Sunday."""
    weekday = weekday_from_sunday(DAY)
    return array(
        *(agg_func(when(weekday == dow, measure).otherwise(0)) for dow in range(7))
    )


def weekday_demand_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each item's demand by weekday, counting trading days without a sale as 0.

    Zero-sales days are counted without generating rows for them, using the difference between the
    shop's running count of each weekday on the item's last and first sale dates.
    """
    sales_df = Inputs(spark, source).read("daily_items_sale")
    items_df = sales_df.groupBy(_ITEM).agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        _totals_by_weekday(F.col("quantity")).alias("sold"),
    )
    running_window = Window.partitionBy("shop_id").orderBy(DAY)
    running_counts_df = get_shop_days(sales_df).select(
        *SHOP_DAY,
        _totals_by_weekday(lit(1), lambda col: F.sum(col).over(running_window)),
    )
    item_ranges_df = items_df.join(
        running_counts_df.toDF("shop_id", "first_day", "at_first"),
        ["shop_id", "first_day"],
    ).join(
        running_counts_df.toDF("shop_id", "last_day", "at_last"),
        ["shop_id", "last_day"],
    )

    first_weekday = weekday_from_sunday("first_day")
    day_counts = [
        F.col("at_last")[dow]
        - F.col("at_first")[dow]
        + (first_weekday == dow).cast("int")
        for dow in range(7)
    ]
    units = [F.col("sold")[dow] for dow in range(7)]
    weekday_structs = [
        struct(
            lit(dow).cast("smallint").alias("sale_dow"),
            day_counts[dow].alias("day_count"),
            units[dow].alias("units"),
        )
        for dow in range(7)
    ]
    profile_df = item_ranges_df.select(
        *_ITEM,
        (sum(units) / sum(day_counts)).alias("overall"),
        inline(array(*weekday_structs)),
    )
    weekday_mean = F.col("units") / F.col("day_count")
    overall_mean = F.col("overall")
    metric_cols = {
        "mean_units": weekday_mean,
        "weekday_index": when(overall_mean > 0, weekday_mean / overall_mean),
    }
    return (
        profile_df.filter(F.col("day_count") > 0)
        .withColumns(metric_cols)
        .drop("overall")
    )


def weather_demand_effect(
    spark: SparkSession, source: str, *, min_days: int = 14
) -> DataFrame:
    """Measure how daily units per shop and category vary with temperature and rainfall."""
    sales_df = Inputs(spark, source).read("daily_items_sale")
    weather_df = (
        aggregate_shop_days(sales_df)
        .select(*SHOP_DAY, "temperature", "precipitation")
        .dropna()
    )
    daily_df = (
        sales_df.groupBy(*SHOP_DAY, "category_name")
        .agg(F.sum("quantity").alias("units"))
        .join(weather_df, SHOP_DAY)
    )

    # Scale to integer hundredths of a degree to keep the sums exact, so a constant series has exactly zero variance.
    scaled_temp = (F.col("temperature") * 100).cast("decimal(5,0)")
    units = F.col("units").cast("decimal(19,0)")
    is_wet_day = F.col("precipitation") >= WET_DAY_MM

    def scaled_covariance(x: Column, y: Column) -> Column:
        return (count("*") * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")

    covariance = scaled_covariance(scaled_temp, units)
    temp_variance = scaled_covariance(scaled_temp, scaled_temp)
    units_variance = scaled_covariance(units, units)
    effects_df = daily_df.groupBy("shop_id", "category_name").agg(
        count("*").alias("day_count"),
        try_divide(covariance * 100, temp_variance).alias("units_per_degree"),
        try_divide(covariance, sqrt(temp_variance * units_variance)).alias(
            "correlation"
        ),
        avg(when(is_wet_day, F.col("units"))).alias("wet_mean"),
        avg(when(~is_wet_day, F.col("units"))).alias("dry_mean"),
    )
    return effects_df.filter(F.col("day_count") >= min_days)


def holiday_event_uplift(
    spark: SparkSession, source: str, *, weeks: int = 4
) -> DataFrame:
    """Compare each holiday or event day with the shop's regular sales on the same weekday in surrounding weeks."""
    daily_df = aggregate_shop_days(Inputs(spark, source).read("daily_items_sale"))
    is_special_day = (F.col("is_holiday") == 1) | (F.col("is_local_event") == 1)
    regular_day_units = when(~is_special_day, F.col("units"))
    baseline_window = (
        Window.partitionBy("shop_id", "weekday")
        .orderBy("day_no")
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    with_baseline_df = daily_df.withColumns(
        {"weekday": F.weekday(DAY), "day_no": unix_date(DAY)}
    ).select(
        *SHOP_DAY,
        "is_holiday",
        "is_local_event",
        "units",
        count(regular_day_units)
        .over(baseline_window)
        .cast("int")
        .alias("baseline_days"),
        avg(regular_day_units).over(baseline_window).alias("baseline_units"),
    )
    baseline = F.col("baseline_units")
    return with_baseline_df.filter(is_special_day).withColumn(
        "uplift", when(baseline > 0, F.col("units") / baseline)
    )
