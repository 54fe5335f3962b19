"""Aggregate hourly readings into daily weather."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, nvl2, struct, when

from tillbook.functions.numbers import exact_sum, finite_or_null, to_fixed_point
from tillbook.operators.payloads import validate_responses, explode_hours
from tillbook.operators.relational import keep_last, estimate_partition_count
from tillbook.schemas import DAY, HOURLY_VARIABLES, SHOP_DAY, WEATHER

# Maps each daily measure to its hourly source column.
_MEASURES = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
}

# Decimal places retained per reading. Archive readings use all 17 significant digits of a double.
_SENSOR_DECIMAL_SCALE = 6
_ARCHIVE_DECIMAL_SCALE = 20

# Aggregating this many one-month responses takes about 270 MB.
_RESPONSES_PER_TASK = 2**12


def aggregate_daily_weather(
    readings: DataFrame, group_cols: list[str], scale: int
) -> DataFrame:
    """Compute the four weather columns and the `readings` count per group and day.

    Temperature and humidity are averaged, precipitation is summed (0 if there are no values), and the
    weather code is the mode, with ties going to the smallest code. Fixed-point sums make results
    independent of row order. Results are rounded half away from zero and are null on overflow.

    Pre-aggregating by code finds the mode with a plain hash aggregate; Spark's `mode`
    would keep a map per group and fall back to sorting all readings.
    """
    fixed_point_cols = {
        name: (f"_{name}_millionths", f"_{name}_rest") for name in _MEASURES
    }
    for name, hourly_col in _MEASURES.items():
        readings = readings.withColumns(
            dict(zip(fixed_point_cols[name], to_fixed_point(col(hourly_col), scale)))
        )
    totals_by_code = readings.groupBy(*group_cols, DAY, "weathercode").agg(
        count("*").alias("readings"),
        *(
            exact_sum(*fixed_point_cols[name]).alias(f"{name}_sum")
            for name in _MEASURES
        ),
        *(
            count(fixed_point_cols[name][0]).alias(f"{name}_scaled")
            for name in _MEASURES
        ),
        *(
            count(hourly_col).alias(f"{name}_count")
            for name, hourly_col in _MEASURES.items()
        ),
    )

    def aggregate_measure(
        name: str, divisor: str, default: int | None = None
    ) -> Column:
        """Divide the daily sum by `divisor`. Truncating to three decimals does not affect rounding to two."""
        thousandths = expr(
            f"bigint(try_cast(try_sum({name}_sum) AS decimal(35,20)) * 1000) div {divisor}"
        )
        thousandths = when(F.sum(f"{name}_count") > 0, thousandths).otherwise(default)
        value = thousandths.cast("decimal(19,0)") * lit(Decimal("0.001"))
        summed_count = F.sum(nvl2(f"{name}_sum", f"{name}_scaled", lit(0)))
        return when(
            summed_count == F.sum(f"{name}_count"), value.try_cast(WEATHER[name])
        ).alias(name)

    # Rank by reading count, breaking ties by the smaller code. A struct key would force a sort aggregate.
    mode_score = col("readings").cast("decimal(19,0)") * 2**32 - col("weathercode")
    return totals_by_code.groupBy(*group_cols, DAY).agg(
        max_by("weathercode", mode_score).alias("weather_code"),
        *(
            aggregate_measure(name, f"nullif(sum({name}_count), 0)")
            for name in ("temperature", "humidity")
        ),
        aggregate_measure("precipitation", "1", default=0),
        F.sum("readings").alias("readings"),
    )


def deduplicate_readings(feed: DataFrame) -> DataFrame:
    """Drop duplicate readings from a live feed and add the observation date."""
    deduplicated = feed.select(
        "reading_id", "shop_id", "obs_time", *HOURLY_VARIABLES
    ).distinct()
    return deduplicated.withColumn(DAY, col("obs_time").cast("date"))


def aggregate_feed_by_day(feed: DataFrame) -> DataFrame:
    """Aggregate a live feed into daily weather per shop, ignoring NaN and infinite values."""
    readings = deduplicate_readings(feed).withColumns(
        {name: finite_or_null(col(name)) for name in _MEASURES.values()}
    )
    return aggregate_daily_weather(readings, ["shop_id"], _SENSOR_DECIMAL_SCALE)


def aggregate_responses_by_day(
    responses: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily weather per archive response and `extra_keys`. An unusable response yields one null-day row.

    Responses are repartitioned once before parsing, with the partition count based on the number of responses.
    This moves fewer bytes than the two shuffles that the per-code and per-day aggregations would otherwise need.
    """
    repartitioned = responses.repartition(
        estimate_partition_count(responses, _RESPONSES_PER_TASK),
        "fetch_id",
        *extra_keys,
    )
    readings = explode_hours(validate_responses(repartitioned))
    return aggregate_daily_weather(
        readings,
        ["fetch_id", "shop_id", "fetched_at", "outcome", *extra_keys],
        _ARCHIVE_DECIMAL_SCALE,
    )


def get_latest_weather(daily_weather: DataFrame) -> DataFrame:
    """Return the most recently fetched `aggregate_responses_by_day` row for each shop day."""
    valid_days = daily_weather.filter(col(DAY).isNotNull()).select(
        *SHOP_DAY, "fetched_at", "fetch_id", *WEATHER
    )
    return keep_last(valid_days, SHOP_DAY, ["fetched_at", "fetch_id"])


def is_weather_missing() -> Column:
    """Check whether all four weather columns of a sales row are null."""
    return reduce(and_, (col(name).isNull() for name in WEATHER))


def find_weather_changes(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize, per affected shop day, how writing the `get_latest_weather` output would change stored rows."""
    stored = sales.groupBy(*SHOP_DAY, *WEATHER).agg(count("*").alias("rows"))
    joined = stored.join(
        weather.select(*SHOP_DAY, "fetch_id", struct(*WEATHER).alias("new")), SHOP_DAY
    )
    new_weather = col("new")
    is_changed = ~struct(*WEATHER).eqNullSafe(new_weather)
    has_new_nulls = reduce(
        or_, (col(name).isNotNull() & new_weather[name].isNull() for name in WEATHER)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    daily_changes = joined.groupBy(*SHOP_DAY, "fetch_id").agg(
        count_rows_where(is_changed).alias("rows_changed"),
        count_rows_where(is_changed & is_weather_missing()).alias("rows_filled"),
        count_rows_where(has_new_nulls).alias("rows_erased"),
        F.max(F.abs(col("temperature") - new_weather["temperature"]))
        .cast("decimal(6,2)")
        .alias("temperature_shift"),
    )
    return daily_changes.filter(col("rows_changed") > 0)
