"""Sales time series and features, per shop or per product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions.dates import weekday_from_sunday
from tillbook.functions.numbers import to_flag
from tillbook.operators.relational import join_lookup
from tillbook.schemas import DAY, FLAGS, SALES_KEY, SERIES_KEY, SHOP_DAY, WEATHER

WET_DAY_MM = 1
LAG_DAYS = (1, 7)
ROLLING_MEAN_DAYS = (7, 28)


def aggregate_shop_days(sales: DataFrame) -> DataFrame:
    """Aggregate by shop and day: total `units`, each weather column's maximum, and flags set if any row has them."""
    return sales.groupBy(SHOP_DAY).agg(
        F.sum("quantity").alias("units"),
        *(F.max(name).alias(name) for name in WEATHER),
        *(F.max(to_flag(col(name) == 1)).alias(name) for name in FLAGS),
    )


def _build_trading_calendars(sales: DataFrame) -> DataFrame:
    """Build each shop's `calendar`: its sorted trading days, with the maximum of each weather column and flag.

    `within_<n>` counts the trading days in the preceding `n` days, and `has_lag_<n>` indicates whether the
    date exactly `n` days earlier was a trading day.
    """
    days = sales.groupBy(SHOP_DAY).agg(
        *(F.max(name).alias(name) for name in WEATHER | FLAGS)
    )
    window = Window.partitionBy("shop_id").orderBy(unix_date(DAY))
    enriched_days = days.withColumns(
        {
            f"within_{n}": count("*").over(window.rangeBetween(-n, -1)).cast("int")
            for n in {*LAG_DAYS, *ROLLING_MEAN_DAYS}
        }
        | {
            f"has_lag_{n}": count("*").over(window.rangeBetween(-n, -n)) > 0
            for n in LAG_DAYS
        }
    )
    day_struct = struct(*enriched_days.drop("shop_id").columns)
    return enriched_days.groupBy("shop_id").agg(
        sort_array(collect_list(day_struct)).alias("calendar")
    )


def _build_filled_series(sales: DataFrame) -> DataFrame:
    """Build each product's zero-filled `history` over its `span`, the shop calendar from its first to last sale."""

    def build_entry(day: Column, quantity: Column, was_filled: bool) -> Column:
        return struct(
            day.alias(DAY),
            quantity.alias("quantity"),
            lit(was_filled).alias("was_filled"),
        )

    # Repartition first: map-side partial lists would be as large as the raw rows and not reduce the shuffle.
    product_sales = (
        sales.repartition(*SERIES_KEY)
        .groupBy(SERIES_KEY)
        .agg(
            collect_list(build_entry(col(DAY), col("quantity"), False)).alias("sold"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
    )
    span = F.filter(
        "calendar", lambda day: day[DAY].between(col("first_day"), col("last_day"))
    )
    gap_entries = transform(
        array_except(f"span.{DAY}", f"sold.{DAY}"),
        lambda day: build_entry(day, lit(0), True),
    )
    with_span = join_lookup(
        product_sales, _build_trading_calendars(sales), "shop_id"
    ).withColumn("span", span)
    return with_span.select(
        *SERIES_KEY, "span", sort_array(concat("sold", gap_entries)).alias("history")
    )


def build_feature_table(sales: DataFrame) -> DataFrame:
    """Build lags, rolling means and daily features per product and trading day, from its first to last sale.

    Trading days without a sale get quantity 0 and `was_filled` set. No rows are generated for closed days:
    the calendar gives the lookback of each lag or mean in trading days. Sales are shuffled once, and
    each product's array is bounded by its shop's number of trading days.
    """
    exploded_days = posexplode(arrays_zip("span", "history")).alias("place", "today")
    product_days = (
        _build_filled_series(sales)
        .withColumn("quantities", col("history.quantity").cast("array<bigint>"))
        .select(*SERIES_KEY, "quantities", exploded_days)
        .select(
            "*", "today.span.*", "today.history.quantity", "today.history.was_filled"
        )
    )

    def get_prior_quantity(trading_days: Column | int) -> Column:
        return get("quantities", col("place") - trading_days)

    def build_lag(n: int) -> Column:
        return (
            when(col(f"has_lag_{n}"), get_prior_quantity(col(f"within_{n}")))
            .cast("int")
            .alias(f"lag_{n}")
        )

    def build_rolling_mean(n: int) -> Column:
        window_size = least(f"within_{n}", "place")
        total = sum(
            when(window_size >= lag, get_prior_quantity(lag)).otherwise(0)
            for lag in range(1, n + 1)
        )
        return try_divide(total, window_size).alias(f"mean_{n}")

    return product_days.select(
        *SALES_KEY,
        "quantity",
        "was_filled",
        *map(build_lag, LAG_DAYS),
        *map(build_rolling_mean, ROLLING_MEAN_DAYS),
        weekday_from_sunday(DAY).alias("sale_dow"),
        *WEATHER,
        *FLAGS,
    )
