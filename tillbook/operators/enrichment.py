"""Enrich sales rows with shop-day features (weather, holidays, local events).

Features are computed once per shop day and joined to the much larger sales table last.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    first,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from tillbook.functions.holidays import holiday_dates, is_national_holiday
from tillbook.functions.numbers import to_flag
from tillbook.operators.relational import join_lookup, estimate_partition_count
from tillbook.operators.shops import with_settings
from tillbook.schemas import DAY, FLAGS, SHOP_DAY, WEATHER

# Sorting this many sales rows uses about 300 MB of memory.
_ROWS_PER_SORT = 2**20


def build_national_calendar(df: DataFrame) -> DataFrame:
    """Return the national holidays for every year present in `df`."""
    years_df = df.select(year(DAY).alias("holiday_year")).dropna().distinct()
    date_exprs = holiday_dates(col("holiday_year"))
    return years_df.withColumns(date_exprs).unpivot(
        "holiday_year", list(date_exprs), "holiday_name", "holiday_date"
    )


def label_national_holidays(shop_days: DataFrame) -> DataFrame:
    """Set `is_holiday` on shop days using the national holiday rules."""
    return shop_days.withColumn("is_holiday", to_flag(is_national_holiday(col(DAY))))


def label_calendar_holidays(
    shop_days: DataFrame, shops: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Set `is_holiday` and the sorted `holiday_names` on shop days from a user-supplied calendar.

    An entry applies to the shops in its region, or to all shops if its region is null.
    """
    holidays_df = calendar.groupBy(col("holiday_date").alias(DAY), "region").agg(
        collect_set("holiday_name").alias("_regional")
    )
    global_holidays_df = holidays_df.filter(col("region").isNull()).select(
        DAY, col("_regional").alias("_everywhere")
    )
    joined_df = (
        with_settings(shop_days, shops, "region")
        .join(holidays_df, [DAY, "region"], "left")
        .join(global_holidays_df, DAY, "left")
    )
    name_arrays = array_compact(array("_regional", "_everywhere"))
    return joined_df.select(
        *shop_days.columns,
        to_flag(array_size(name_arrays) > 0).alias("is_holiday"),
        sort_array(array_distinct(flatten(name_arrays))).alias("holiday_names"),
    )


def label_local_events(
    shop_days: DataFrame, shops: DataFrame, events: DataFrame
) -> DataFrame:
    """Set `is_local_event` on shop days: 1 if an event is listed that day for the shop's area."""
    event_days_df = (
        events.select("area", col("event_date").alias(DAY))
        .distinct()
        .withColumn("_listed", lit(True))
    )
    joined_df = join_lookup(
        with_settings(shop_days, shops, "area"), event_days_df, ["area", DAY], "left"
    )
    return joined_df.select(
        *shop_days.columns, to_flag(col("_listed")).alias("is_local_event")
    )


def _pack_struct(df: DataFrame, columns: Iterable[str], struct_name: str) -> DataFrame:
    """Pack columns into a struct, to distinguish null values from unmatched rows after an outer join."""
    return df.select(*SHOP_DAY, struct(*columns).alias(struct_name))


def _unpack_struct(
    sales: DataFrame, columns: Iterable[str], struct_name: str
) -> DataFrame:
    struct_col = col(struct_name)
    update_exprs = {
        column: when(struct_col.isNull(), col(column)).otherwise(struct_col[column])
        for column in columns
    }
    return sales.withColumns(update_exprs).drop(struct_name)


def overwrite_days(
    sales: DataFrame, updates: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Overwrite `columns` with the values in `updates`, including nulls, for all rows of the matching shop days."""
    return _unpack_struct(
        sales.join(_pack_struct(updates, columns, "_new"), SHOP_DAY, "left"),
        columns,
        "_new",
    )


def overwrite_days_sorted(
    sales: DataFrame,
    updates: DataFrame,
    columns: Iterable[str],
    leading_cols: list[str],
) -> DataFrame:
    """Like `overwrite_days`, but sort the result by `leading_cols` and then by shop day.

    `leading_cols` must be functionally dependent on the shop day. Updates are unioned with the sales
    rows and applied over a window, so a single shuffle handles both the join and the sort.
    The partition count scales with the row count so that the sorts do not need to spill.
    """
    sort_cols = [*leading_cols, *SHOP_DAY]
    packed_updates_df = updates.dropna(subset=SHOP_DAY).select(
        *sort_cols, struct(*columns).alias("_offer")
    )
    combined_df = sales.unionByName(packed_updates_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionByRange(
        estimate_partition_count(combined_df, _ROWS_PER_SORT), *sort_cols
    )
    filled_df = partitioned_df.withColumn(
        "_new", first("_offer", ignorenulls=True).over(Window.partitionBy(sort_cols))
    )
    return _unpack_struct(
        filled_df.filter(isnull("_offer")).drop("_offer"), columns, "_new"
    )


def with_weather(
    shop_days: DataFrame, weather: DataFrame, join_keys: list[str] = SHOP_DAY
) -> DataFrame:
    """Add the `weather` struct, which is null where no weather record matches."""
    return shop_days.join(
        weather.select(*join_keys, struct(*WEATHER).alias("weather")), join_keys, "left"
    )


def with_day_flags(
    shop_days: DataFrame, shops: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the `flags` struct to distinct shop days returned by `with_weather`."""
    labelled_df = label_local_events(label_national_holidays(shop_days), shops, events)
    return labelled_df.select(*SHOP_DAY, "weather", struct(*FLAGS).alias("flags"))


def day_count_aggregates() -> list[Column]:
    """Return aggregates over `with_day_flags` output that count the non-null days for weather and for each flag."""
    return [
        count("weather").alias("weather_days"),
        count("flags.is_holiday").alias("holiday_days"),
        count("flags.is_local_event").alias("event_days"),
    ]


def enrich(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Apply the features from `with_day_flags` to all sales rows of the matching shop days in a single join."""
    joined_df = sales.join(features, SHOP_DAY, "left")
    return _unpack_struct(_unpack_struct(joined_df, FLAGS, "flags"), WEATHER, "weather")
