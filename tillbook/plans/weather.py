"""Jobs that aggregate hourly weather by day and backfill it into the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col

from tillbook.operators.merge import get_shop_days
from tillbook.operators.payloads import (
    validate_responses,
    get_skipped_responses,
    explode_hours,
)
from tillbook.operators.relational import broadcast_if_small
from tillbook.operators.requests import (
    CHUNK_DAYS,
    fewest_ranges,
    with_request_parameters,
)
from tillbook.operators.shops import Location
from tillbook.operators.weather import (
    aggregate_feed_by_day,
    get_latest_weather,
    aggregate_responses_by_day,
    find_weather_changes,
)
from tillbook.plans.fetching import collect_answers
from tillbook.schemas import (
    ARCHIVE_DAYS,
    DAY,
    HOURLY_VARIABLES,
    SALES,
    SHOP_DAY,
    WEATHER,
)
from tillbook.sources.archive import Archive
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.tables import MonthlyTable
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "weather_response_check",
    "weather_payload_hours",
    "weather_daily_by_response",
    "weather_daily_latest",
    "batch_day_weather",
    "weather_daily_rollup",
    "weather_revisions",
    "weather_backfill_all",
    "weather_backfill_dates",
]

SKIPPED_RESPONSES = "skipped_weather_responses"

# Approximate size ratio of hourly payloads to their daily aggregates.
_ROLLUP_REDUCTION_FACTOR = 10


def _resolve_latest_weather(
    responses_df: DataFrame, days: DataFrame, size_bytes: int, warehouse: Warehouse
) -> DataFrame:
    """Return the latest weather, where available, for the given distinct shop days. Quarantine unusable responses.

    Each response is parsed once. Its daily rows are appended to `weather_by_response`, which is read with
    partition pruning. Its ID is recorded in `parsed_weather_responses` only after the other writes.
    """
    parsed_ids_table = warehouse.table(
        "parsed_weather_responses", {"fetch_id": "bigint"}
    )
    weather_table = warehouse.monthly_table(
        "weather_by_response",
        ARCHIVE_DAYS,
        None,
        size_bytes // _ROLLUP_REDUCTION_FACTOR,
    )
    with Scratch(warehouse.spark) as scratch:
        if parsed_ids_table.version:
            responses_df = scratch.unseen(
                responses_df, parsed_ids_table.read(), "fetch_id"
            )
        new_days_df, row_count = scratch.keep_counted(
            aggregate_responses_by_day(responses_df)
        )
        if row_count:
            weather_table.append(new_days_df.dropna(subset=DAY))
            warehouse.set_aside(
                SKIPPED_RESPONSES, get_skipped_responses(new_days_df), "fetch_id"
            )
            parsed_ids_table.append(new_days_df.select("fetch_id").distinct())
    return get_latest_weather(weather_table.read_days(days))


def load_recorded_weather(
    days: DataFrame, day_count: int, inputs: Inputs, warehouse: Warehouse
) -> DataFrame:
    """Load weather for at most `day_count` distinct shop days from those shops' recorded responses.

    Responses are not filtered by date range, since a payload may include days that were not requested.
    """
    shops_df = broadcast_if_small(days.select("shop_id").distinct(), day_count)
    responses_df = inputs.read("weather_responses").join(
        shops_df, "shop_id", "left_semi"
    )
    repartitioned_df = inputs.spread_documents("weather_responses", responses_df)
    return _resolve_latest_weather(
        repartitioned_df, days, inputs.size("weather_responses"), warehouse
    )


def load_or_fetch_weather(
    days: DataFrame,
    day_count: int,
    inputs: Inputs,
    warehouse: Warehouse,
    archive: Archive | None,
    chunk_days: int,
    location: Location,
    refresh: bool,
) -> DataFrame:
    """Return the latest weather for at most `day_count` distinct shop days, from `archive` or recorded responses.

    A missing response fails the job unless `refresh` is set, in which case those days keep their existing weather.
    """
    if archive is None:
        return load_recorded_weather(days, day_count, inputs, warehouse)
    requests_df = with_request_parameters(
        fewest_ranges(days, chunk_days), inputs.read("shops"), location
    )
    responses_df = collect_answers(
        requests_df, archive, warehouse, fail_on_no_reply=not refresh, refresh=refresh
    )
    return _resolve_latest_weather(
        responses_df.dropna(subset="fetch_id"), days, 0, warehouse
    )


def weather_response_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate each archive response and report whether it is usable or why it failed."""
    validated_df = validate_responses(
        Inputs(spark, source).read_documents("weather_responses")
    )
    days = array_distinct(col("hours.time").cast("array<date>"))
    count_cols = array_size("hours").alias("hour_count"), array_size(days).alias(
        "day_count"
    )
    return validated_df.select("fetch_id", "shop_id", "outcome", *count_cols)


def weather_payload_hours(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explode archive payloads into one typed row per hour and quarantine unusable responses."""
    warehouse = Warehouse(spark, target)
    validated_df = validate_responses(
        Inputs(spark, source).read_documents("weather_responses")
    )
    published_df = warehouse.publish(
        "checked_weather_responses",
        validated_df.select("fetch_id", "shop_id", "outcome", "hours"),
    )
    warehouse.set_aside(
        SKIPPED_RESPONSES, get_skipped_responses(published_df), "fetch_id"
    )
    hourly_df = explode_hours(published_df).filter(col("hour_no").isNotNull())
    return hourly_df.select(
        "fetch_id", "hour_no", "shop_id", "obs_time", *HOURLY_VARIABLES
    )


def weather_daily_by_response(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each usable response to daily weather separately, showing how the archive revised each day."""
    days = aggregate_responses_by_day(
        Inputs(spark, source).read_documents("weather_responses")
    )
    return days.filter(col(DAY).isNotNull()).drop("fetched_at", "outcome")


def weather_daily_latest(spark: SparkSession, source: str) -> DataFrame:
    """Build daily weather per shop from overlapping responses, taking all of a day's values from its latest fetch."""
    responses_df = Inputs(spark, source).read_documents("weather_responses")
    return get_latest_weather(aggregate_responses_by_day(responses_df)).drop(
        "fetched_at"
    )


def batch_day_weather(spark: SparkSession, source: str) -> DataFrame:
    """Preview `weather_backfill_dates`: return weather for the days that were both requested and fetched."""
    requested_days_df = get_shop_days(Inputs(spark, source).read("batch_rows"))
    return weather_daily_latest(spark, source).join(
        requested_days_df, SHOP_DAY, "left_semi"
    )


def weather_daily_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the live feed of hourly readings to daily weather per shop."""
    return aggregate_feed_by_day(Inputs(spark, source).read("hourly_weather"))


def weather_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Preview `weather_backfill_all`: return the shop days whose weather it would fill, update or set to null."""
    return find_weather_changes(
        Inputs(spark, source).read("daily_items_sale"),
        weather_daily_latest(spark, source),
    )


def _backfill(
    job_name: str,
    weather_df: DataFrame,
    sales_table: MonthlyTable,
    warehouse: Warehouse,
    scratch: Scratch,
) -> DataFrame:
    weather_df, weather_day_count = scratch.keep_counted(weather_df)
    if weather_day_count:
        sales_table.set_columns(weather_df, WEATHER)
    warehouse.report(job_name, weather_days=weather_day_count)
    return sales_table.read().select(*SALES)


def weather_backfill_all(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
) -> DataFrame:
    """Refresh weather for every day in the sales table, even if already populated, and return the table.

    The archive revises recent days, so weather stored at ingestion is provisional. Days not covered
    by a usable response keep their existing values.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    sales_table = warehouse.sales(inputs)
    with Scratch(spark) as scratch:
        days, day_count = scratch.keep_counted(get_shop_days(sales_table.read()))
        weather_df = load_or_fetch_weather(
            days,
            day_count,
            inputs,
            warehouse,
            archive,
            chunk_days,
            location,
            refresh=True,
        )
        return _backfill(
            "weather_backfill_all", weather_df, sales_table, warehouse, scratch
        )


def weather_backfill_dates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    days: DataFrame | None = None,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
    refresh: bool = False,
) -> DataFrame:
    """Backfill weather for the given shop days (by default, those in the batches) and return the sales table.

    With an `archive`, each request covers at most `chunk_days`, and shops without a location default to `location`.
    `refresh` refetches even when a response is already stored.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    with Scratch(spark) as scratch:
        requested_days_df, day_count = scratch.keep_counted(
            get_shop_days(inputs.read("batch_rows") if days is None else days)
        )
        weather_df = load_or_fetch_weather(
            requested_days_df,
            day_count,
            inputs,
            warehouse,
            archive,
            chunk_days,
            location,
            refresh,
        )
        return _backfill(
            "weather_backfill_dates",
            weather_df,
            warehouse.sales(inputs),
            warehouse,
            scratch,
        )
