"""Streaming jobs that update the sales table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.requests import CHUNK_DAYS
from tillbook.operators.shops import Location
from tillbook.plans.batches import merge_batches
from tillbook.plans.ingest import Ingestion
from tillbook.plans.run_weather import RunWeatherFetcher
from tillbook.schemas import SALES_WITH_WEEKDAY
from tillbook.sources.archive import Archive
from tillbook.sources.inputs import Inputs
from tillbook.sources.landing import deduplicate_receipts
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig, run_stream, running

__all__ = ["stream_ingest_enrich", "stream_sales_upsert"]


def stream_ingest_enrich(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
    new_table: bool = False,
) -> DataFrame:
    """Ingest and enrich each incoming file as a separate run, and return the sales table.

    One stream writes uploads from `source` to the landing zone, and a second ingests from there, including
    files submitted directly. Stored rows record when their file was received, so files can arrive out of
    order. See `ingest_enrich` for the other options.
    """
    weather_fetcher = archive and RunWeatherFetcher(archive, chunk_days)
    ingestion = Ingestion.open(
        spark, source, target, weather_fetcher, location, new_table
    )
    inputs = ingestion.inputs
    warehouse = ingestion.out
    landing = ingestion.out.landing()

    def land_uploads(uploads: DataFrame) -> None:
        landing.deliver(inputs.spread_documents("uploads", uploads))

    def ingest_uploads(receipts: DataFrame) -> None:
        ingestion.run(deduplicate_receipts(receipts), warehouse.ledger())

    uploads = inputs.stream("uploads", pace.files_per_batch)
    receipts = landing.watch(pace.files_per_batch)
    with running(
        uploads, land_uploads, warehouse.checkpoint("land_uploads"), pace
    ) as landing_query:
        run_stream(
            receipts,
            ingest_uploads,
            warehouse.checkpoint("stream_ingest_enrich"),
            pace,
            fed_by=landing_query,
        )
    return ingestion.sales()


def stream_sales_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of daily totals into the sales table and return the table. Totals can arrive out of order."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    batches = inputs.stream("batch_rows", pace.files_per_batch)
    run_stream(
        batches,
        lambda batch_df: merge_batches(batch_df, inputs, warehouse),
        warehouse.checkpoint("stream_sales_upsert"),
        pace,
    )
    return warehouse.sales(inputs).read().select(*SALES_WITH_WEEKDAY)
