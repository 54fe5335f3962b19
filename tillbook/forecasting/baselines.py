"""Feature table generation and per-product baseline forecasts for benchmarking trained models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.operators.series import build_feature_table
from tillbook.schemas import DAY, SERIES_KEY
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["forecast_features", "forecast_backtest", "smoothing_forecast"]

HORIZON_DAYS = 7


def with_horizons(df: DataFrame) -> DataFrame:
    """Explode each row into one row per forecast day, with a 1-based `horizon` column."""
    return df.withColumn("horizon", explode(sequence(lit(1), lit(HORIZON_DAYS))))


def forecast_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a training table: zero-filled daily series with lags, trailing means, weather and flags."""
    features = build_feature_table(Inputs(spark, source).read("daily_items_sale"))
    return Warehouse(spark, target).publish("forecast_features", features)


def forecast_backtest(spark: SparkSession, source: str, *, weeks: int = 4) -> DataFrame:
    """Backtest a same-weekday moving average forecast and return error metrics per shop and month.

    It needs no training, so it serves as the baseline for any model. Missing days are skipped, not zero-filled.
    """
    sales = Inputs(spark, source).read("daily_items_sale")
    lookback_window = (
        Window.partitionBy(*SERIES_KEY, weekday(DAY))
        .orderBy(unix_date(DAY))
        .rangeBetween(-7 * weeks, -7)
    )
    scored = sales.withColumn("forecast", avg("quantity").over(lookback_window)).filter(
        col("forecast").isNotNull()
    )
    abs_error = F.abs(col("quantity") - col("forecast"))
    return scored.groupBy("shop_id", month_start(DAY).alias("sale_month")).agg(
        count("*").alias("scored_rows"),
        F.sum("quantity").alias("actual_units"),
        F.sum("forecast").alias("forecast_units"),
        avg(abs_error).alias("mae"),
        try_divide(
            F.sum(abs_error), F.sum(F.abs(col("quantity").cast("bigint")))
        ).alias("wape"),
    )


def smoothing_forecast(
    spark: SparkSession,
    source: str,
    *,
    level_gain: float = 0.2,
    weekday_gain: float = 0.1
) -> DataFrame:
    """Forecast each product's next week using exponential smoothing with additive weekly seasonality.

    Smoothing is sequential, so it folds over each product's history array, which has at most one entry per day.
    """
    sale = struct(
        DAY,
        weekday(DAY).alias("weekday"),
        col("quantity").cast("double").alias("quantity"),
    )
    # Repartition first: map-side partial aggregation of collect_list would not reduce the shuffle size.
    sales = Inputs(spark, source).read("daily_items_sale").repartition(*SERIES_KEY)
    history = sort_array(collect_list(sale))
    series = sales.groupBy(SERIES_KEY).agg(
        history.alias("history"), F.max(DAY).alias("last_day")
    )

    def build_state(level: Column, offsets: list[Column]) -> Column:
        return struct(level.alias("level"), array(*offsets).alias("offsets"))

    def update_state(state: Column, observation: Column) -> Column:
        error = (
            observation["quantity"]
            - state["level"]
            - state["offsets"][observation["weekday"]]
        )
        deltas = (
            when(observation["weekday"] == n, weekday_gain * error).otherwise(0.0)
            for n in range(7)
        )
        return build_state(
            state["level"] + level_gain * error,
            [state["offsets"][n] + delta for n, delta in enumerate(deltas)],
        )

    # The level is initialised to the first quantity, so the first update has zero error and is a no-op.
    final_state = aggregate(
        "history",
        build_state(col("history")[0]["quantity"], [lit(0.0)] * 7),
        update_state,
    )
    forecast_days = with_horizons(
        series.select(*SERIES_KEY, "last_day", final_state.alias("final"))
    )
    day = date_add("last_day", col("horizon"))
    level = col("final.level")
    predicted = greatest(level + col("final.offsets")[weekday(day)], lit(0.0))
    return forecast_days.select(
        *SERIES_KEY,
        day.alias("forecast_day"),
        "horizon",
        level.alias("final_level"),
        predicted.alias("predicted")
    )
