"""Jobs for daily totals that upstream systems push as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.enrichment import (
    day_count_aggregates,
    with_day_flags,
    enrich,
    with_weather,
)
from tillbook.operators.merge import (
    build_change_feed,
    get_latest_batch_rows,
    number_batch_days,
    find_duplicate_batch_keys,
    get_shop_days,
    upsert,
    get_valid_batch_rows,
)
from tillbook.operators.relational import broadcast_if_small
from tillbook.operators.requests import CHUNK_DAYS
from tillbook.operators.shops import Location
from tillbook.plans.weather import load_or_fetch_weather
from tillbook.schemas import CLEAN_SALES, SALES_WITH_WEEKDAY
from tillbook.sources.archive import Archive
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "sales_upsert",
    "batch_upsert_enrich",
    "pending_rows",
    "affected_dates",
    "batch_duplicate_keys",
    "upsert_change_feed",
]


def merge_batches(batches: DataFrame, inputs: Inputs, out: Warehouse) -> None:
    """Upsert batch rows into the sales table without enriching them."""
    days = get_shop_days(get_valid_batch_rows(batches))
    out.sales(inputs).merge(
        days, lambda stored: upsert(stored, get_latest_batch_rows(batches))
    )


def merge_and_enrich(
    updates: DataFrame,
    days: DataFrame,
    inputs: Inputs,
    out: Warehouse,
    scratch: Scratch,
) -> DataFrame:
    """Upsert `updates`, enrich all sales rows on `days`, and return the `with_day_flags` output.

    `updates` comes from `get_latest_revisions` and `days` from `with_weather`. Both changes are
    committed atomically in one version of the sales table, so readers never see a partial update.
    """
    features, day_count = scratch.keep_counted(
        with_day_flags(days, inputs.read("shops"), inputs.read("local_events"))
    )
    out.sales(inputs).merge(
        features,
        lambda stored: enrich(
            upsert(stored, updates), broadcast_if_small(features, day_count)
        ),
    )
    return features


def sales_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert batches into the sales table, preserving existing enrichment, and return the table.

    The most recently received row per key is kept regardless of its sale date, so senders can
    correct a total by resending it. The upsert is idempotent and never deletes rows.
    """
    inputs = Inputs(spark, source)
    out = Warehouse(spark, target)
    merge_batches(inputs.read("batch_rows"), inputs, out)
    return out.sales(inputs).read().select(*SALES_WITH_WEEKDAY)


def batch_upsert_enrich(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
    refresh: bool = False,
) -> DataFrame:
    """Upsert batches, enrich the affected days with weather, holidays and events, and return the sales table.

    See `weather_backfill_dates` for the weather options.
    """
    inputs = Inputs(spark, source)
    out = Warehouse(spark, target)
    with Scratch(spark) as scratch:
        updates, row_count = scratch.keep_counted(
            get_latest_batch_rows(inputs.read("batch_rows"))
        )
        weather = load_or_fetch_weather(
            get_shop_days(updates),
            row_count,
            inputs,
            out,
            archive,
            chunk_days,
            location,
            refresh,
        )
        features = merge_and_enrich(
            updates, with_weather(get_shop_days(updates), weather), inputs, out, scratch
        )
        day_counts = features.agg(*day_count_aggregates()).first().asDict()
        out.report("batch_upsert_enrich", merged_rows=row_count, **day_counts)
    return out.sales(inputs).read().select(*SALES_WITH_WEEKDAY)


def pending_rows(spark: SparkSession, source: str) -> DataFrame:
    """Preview the rows an upsert would write: the latest per key, with its source batch and line number."""
    updates = get_latest_batch_rows(Inputs(spark, source).read("batch_rows"))
    return updates.select(
        *CLEAN_SALES, col("revision.source_id").alias("batch_id"), "revision.line_no"
    )


def affected_dates(spark: SparkSession, source: str) -> DataFrame:
    """List the days to enrich for each batch, numbered in order and with the first and last date."""
    return number_batch_days(Inputs(spark, source).read("batch_rows"))


def batch_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys within each batch and the quantity discarded by keeping only the last line."""
    return find_duplicate_batch_keys(Inputs(spark, source).read("batch_rows"))


def upsert_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write an audit trail of the rows each batch would insert, update or leave unchanged."""
    inputs = Inputs(spark, source)
    changes = build_change_feed(
        inputs.read("batch_rows"), inputs.read("daily_items_sale")
    )
    return Warehouse(spark, target).publish("upsert_change_feed", changes)
