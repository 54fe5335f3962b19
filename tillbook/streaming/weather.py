"""Streaming jobs that update daily weather."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.merge import get_shop_days
from tillbook.operators.payloads import get_skipped_responses
from tillbook.operators.weather import (
    aggregate_feed_by_day,
    deduplicate_readings,
    get_latest_weather,
    aggregate_responses_by_day,
)
from tillbook.plans.weather import SKIPPED_RESPONSES
from tillbook.schemas import (
    ARCHIVE_DAYS,
    DAY,
    HOURLY_VARIABLES,
    SALES,
    SHOP_DAY,
    WEATHER,
    Schema,
)
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig, run_stream

__all__ = ["stream_weather_backfill", "stream_weather_daily"]

_SHOP_DAY_SCHEMA: Schema = {"shop_id": "bigint", DAY: "date"}
_FEED_READINGS_SCHEMA = (
    _SHOP_DAY_SCHEMA
    | {"reading_id": "bigint", "obs_time": "timestamp_ntz"}
    | HOURLY_VARIABLES
)
_FEED_DAYS_SCHEMA = _SHOP_DAY_SCHEMA | WEATHER | {"readings": "bigint"}


def stream_weather_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Backfill weather columns in the sales table as archive responses arrive, and return the table.

    The `archive_weather` table stores the latest fetch for each shop day, so an older fetch that
    arrives late cannot overwrite a newer one.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    archive_table = warehouse.monthly_table(
        "archive_weather", ARCHIVE_DAYS, SHOP_DAY, inputs.size("weather_responses")
    )

    def process_batch(batch_df: DataFrame) -> None:
        with Scratch(spark) as scratch:
            incoming_weather = scratch.keep(
                aggregate_responses_by_day(
                    inputs.spread_documents("weather_responses", batch_df)
                )
            )
            warehouse.set_aside(
                SKIPPED_RESPONSES, get_skipped_responses(incoming_weather), "fetch_id"
            )
            affected_days = get_shop_days(incoming_weather)
            latest_weather = scratch.keep(
                get_latest_weather(
                    archive_table.read_days(affected_days).unionByName(
                        incoming_weather.select(*ARCHIVE_DAYS)
                    )
                )
            )
            archive_table.replace_days(affected_days, latest_weather)
            warehouse.sales(inputs).set_columns(latest_weather, WEATHER)

    responses = inputs.stream("weather_responses", pace.files_per_batch)
    run_stream(
        responses, process_batch, warehouse.checkpoint("stream_weather_backfill"), pace
    )
    return warehouse.sales(inputs).read().select(*SALES)


def stream_weather_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain and return daily weather aggregates from hourly readings, handling late data and duplicates.

    Readings are stored in `feed_readings`, and a day is recomputed whenever a reading for it arrives.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    size_bytes = inputs.size("hourly_weather")
    readings_table = warehouse.monthly_table(
        "feed_readings", _FEED_READINGS_SCHEMA, None, size_bytes
    )
    daily_table = warehouse.monthly_table(
        "feed_weather", _FEED_DAYS_SCHEMA, SHOP_DAY, size_bytes
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_days = get_shop_days(
            readings_table.append(deduplicate_readings(batch_df))
        )
        daily_table.replace_days(
            affected_days,
            aggregate_feed_by_day(readings_table.read_days(affected_days)),
        )

    feed = inputs.stream("hourly_weather", pace.files_per_batch)
    run_stream(feed, process_batch, warehouse.checkpoint("stream_weather_daily"), pace)
    return daily_table.read()
