"""Main ingestion job: load uploaded files into the enriched sales table, recording one run per file.

All pending files are processed together, but each is validated and recorded independently:

1. Each CSV file in the landing folder gets a QUEUED run; other files are rejected.
2. Pending runs become RUNNING. Their files are validated and, if an archive is given, weather is fetched.
3. Rows from valid runs are upserted and enriched in a single commit to the sales table.
4. Only after that commit are the runs marked SUCCESS or FAILED.

Runs that are left RUNNING or fail because of a job-level error are retried by the next job.
"""

import traceback
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.cleaning import (
    is_csv,
    parse_uploads,
    describe_rejection,
    count_rows_per_day,
    to_sales_records,
    validate_uploads,
    with_rejection_reasons,
)
from tillbook.operators.enrichment import with_weather
from tillbook.operators.merge import get_latest_revisions, get_shop_days
from tillbook.operators.relational import broadcast_if_small, keep_last, observe_metrics
from tillbook.operators.requests import CHUNK_DAYS, date_chunks
from tillbook.operators.runs import (
    mark_finished,
    is_finished,
    extract_log_metric,
    queued_run_columns,
    mark_started,
)
from tillbook.operators.shops import Location, with_time_zone
from tillbook.plans.batches import merge_and_enrich
from tillbook.plans.run_weather import RunWeatherFetcher
from tillbook.plans.uploads import land_uploads, quarantine_rejected_uploads
from tillbook.plans.weather import load_recorded_weather
from tillbook.schemas import SALES_TABLE, SALES_WITH_WEEKDAY, SHOP_DAY
from tillbook.sources.archive import Archive, ArchiveAsItWas
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.landing import RECEIPTS
from tillbook.sources.ledger import Ledger
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "ingest_enrich",
    "ingest_live_weather",
    "ingest_resume",
    "ingest_run_report",
    "upload_admission",
]

# A new installation has none of these inputs yet, and files may be placed directly in the landing folder.
_OPTIONAL_INPUTS = ["uploads", "shops", "weather_responses", "local_events"]

# Maps each metric logged by a successful run to its label in the log.
_LOG_METRIC_LABELS = {
    "rows_upserted": "merged rows",
    "sale_days": "sale days",
    "weather_days": "weather days",
    "holiday_days": "holiday days",
    "event_days": "event days",
}


def _with_runs(receipts: DataFrame, ledger: Ledger) -> DataFrame:
    """Join each receipt to its run in the ledger, defaulting to a queued run flagged `is_new`.

    Runs are matched on `job_id` and `upload_id`, or on `job_id` alone if the run's `upload_id` is null.
    """
    defaults = queued_run_columns()
    existing_runs = ledger.read(among=receipts).select(
        struct("job_id", "upload_id", *defaults).alias("run")
    )
    run = col("run")
    join_expr = expr(
        "run.job_id = job_id AND (run.upload_id IS NULL OR run.upload_id = upload_id)"
    )
    run_cols = {
        name: when(run.isNull(), value).otherwise(run[name])
        for name, value in defaults.items()
    }
    return (
        receipts.join(existing_runs, join_expr, "left")
        .withColumns(run_cols | {"is_new": run.isNull()})
        .drop("run")
    )


def _split_by_csv_extension(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into CSV files and rejected files, adding `verdict` and `reason` to the latter."""
    is_csv_file = is_csv(col("file_name"))
    rejected = files.filter(~is_csv_file).withColumn("verdict", lit("not_csv"))
    return files.filter(is_csv_file), rejected.withColumn(
        "reason", describe_rejection(col("verdict"))
    )


def _finalize_runs(run_results: DataFrame, days: DataFrame) -> DataFrame:
    """Mark runs as finished, logging `reason` as the error if it is set and the run's metrics otherwise."""
    day_count = count("*")
    metrics = days.groupBy("upload_id").agg(
        F.sum("rows").alias("rows_upserted"),
        count("weather").alias("weather_days"),
        *(
            day_count.alias(name)
            for name in ("sale_days", "holiday_days", "event_days")
        ),
    )
    log_lines = (
        format_string(f"{label}: %d", zeroifnull(name))
        for name, label in _LOG_METRIC_LABELS.items()
    )
    return mark_finished(
        run_results.join(metrics, "upload_id", "left"),
        col("reason"),
        concat_ws("\n", *log_lines),
    )


@dataclass(frozen=True)
class Ingestion:
    """Ingests landed files from `inputs` into `out`. Uses recorded weather responses if `fresh` is None."""

    inputs: Inputs
    out: Warehouse
    fresh: RunWeatherFetcher | None
    location: Location

    @staticmethod
    def open(
        spark: SparkSession,
        source: str,
        target: str | None,
        weather_fetcher: RunWeatherFetcher | None,
        location: Location,
        new_table: bool,
    ) -> "Ingestion":
        """Create an ingestion. Fails before any write if the sales table is missing, unless `new_table` is set."""
        inputs = Inputs(
            spark,
            source,
            [*_OPTIONAL_INPUTS, SALES_TABLE] if new_table else _OPTIONAL_INPUTS,
        )
        out = Warehouse(spark, target)
        out.sales(inputs)
        return Ingestion(inputs, out, weather_fetcher, location)

    def sales(self) -> DataFrame:
        return self.out.sales(self.inputs).read().select(*SALES_WITH_WEEKDAY)

    def run_waiting(self, existing_runs: DataFrame | None = None) -> None:
        self.run(land_uploads(self.inputs, self.out), self.out.ledger(existing_runs))

    def run(self, receipts: DataFrame, ledger: Ledger) -> None:
        """Run all four ingestion steps for `receipts`, skipping finished runs that are not marked for retry."""
        is_csv_file = is_csv(col("file_name"))
        files, observation = observe_metrics(
            _with_runs(receipts, ledger).filter(~is_finished() | col("will_retry")),
            run_count=count_if(is_csv_file),
            total_bytes=F.sum(when(is_csv_file, col("size_bytes"))),
        )
        with Scratch(self.out.spark) as scratch:
            queued, rejected = _split_by_csv_extension(scratch.keep(files))
            runs = mark_started(queued, format_string("reading %d bytes", "size_bytes"))
            ledger.record(queued.filter("is_new"), then=runs)
            if not observation.get["run_count"]:
                quarantine_rejected_uploads(rejected, self.out)
                return
            try:
                finished = self._process(runs, rejected, scratch, **observation.get)
            except Exception as error:
                summary = traceback.format_exception_only(error)[0].splitlines()[0]
                trace = "".join(traceback.format_tb(error.__traceback__)).rstrip()
                ledger.record(
                    mark_finished(runs, lit(f"{summary}\n{trace}")).withColumn(
                        "will_retry", lit(True)
                    )
                )
                raise
            ledger.record(finished)

    def _process(
        self,
        runs: DataFrame,
        rejected: DataFrame,
        scratch: Scratch,
        run_count: int,
        total_bytes: int,
    ) -> DataFrame:
        """Validate and merge the files of started runs, and return the runs in their final state.

        Records are shuffled once, by sales key. Everything else is computed per file or per day.
        """
        files = with_time_zone(
            runs.select(*RECEIPTS), self.inputs.read("shops"), self.location.time_zone
        )
        records = scratch.keep(
            parse_uploads(self.out.landing().open(files, total_bytes))
        )
        run_results = scratch.keep(
            runs.join(
                with_rejection_reasons(validate_uploads(records), records), "upload_id"
            )
        )
        quarantine_rejected_uploads(
            run_results.unionByName(rejected, allowMissingColumns=True), self.out
        )

        def filter_to_valid_runs(df: DataFrame, run_results: DataFrame) -> DataFrame:
            valid_upload_ids = run_results.filter(isnull("reason")).select("upload_id")
            return df.join(
                broadcast_if_small(valid_upload_ids, run_count),
                "upload_id",
                "left_semi",
            )

        days, day_count = scratch.keep_counted(
            count_rows_per_day(
                filter_to_valid_runs(to_sales_records(records), run_results)
            )
        )
        if self.fresh:
            weather, errors = self.fresh.fetch(
                days, self.inputs.read("shops"), self.location, self.out, scratch
            )
            updated_results = run_results.join(errors, "upload_id", "left").withColumn(
                "reason", coalesce("reason", "error")
            )
            run_results = scratch.keep(updated_results)
            days = scratch.keep(
                with_weather(
                    filter_to_valid_runs(days, run_results),
                    weather,
                    ["upload_id", *SHOP_DAY],
                )
            )
        else:
            weather = load_recorded_weather(
                get_shop_days(days), day_count, self.inputs, self.out
            )
            days = scratch.keep(with_weather(days, weather))

        candidates = days.withColumn("has_weather", isnotnull("weather"))
        latest_weather = keep_last(
            candidates, SHOP_DAY, ["has_weather", "received_at", "upload_id"]
        ).select(*SHOP_DAY, "weather")
        updates = get_latest_revisions(
            filter_to_valid_runs(to_sales_records(records), run_results),
            "upload_id",
            "record_no",
        )
        merge_and_enrich(updates, latest_weather, self.inputs, self.out, scratch)
        return _finalize_runs(run_results, days)


def ingest_enrich(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
    new_table: bool = False,
) -> DataFrame:
    """Validate, clean, merge and enrich uploaded sales files, and return the full sales table.

    Each file has its own run in the ledger. Rejected files leave sales unchanged and are recorded
    with a reason in the `rejected_uploads` table. Files whose run has finished are not reprocessed.

    By default, weather comes from the recorded responses in `source`. If `archive` is given, each run
    fetches it as in `ingest_live_weather`, but only for the date ranges in which its file has sales.
    Set `new_table` to start without any sales history.
    """
    weather_fetcher = archive and RunWeatherFetcher(archive, chunk_days)
    ingestion = Ingestion.open(
        spark, source, target, weather_fetcher, location, new_table
    )
    ingestion.run_waiting()
    return ingestion.sales()


def ingest_live_weather(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
    new_table: bool = False,
) -> DataFrame:
    """Ingest uploads, fetching weather for each run, and return the full sales table.

    Each run requests its full date range in chunks, regardless of earlier fetches, so re-uploading a file
    repairs missing or incorrect weather. Chunks that the archive rejects or has no data for are recorded
    in `skipped_weather_chunks`. A missing response or malformed body fails only the affected run.

    If `archive` is not given, recorded responses are replayed as of the time each file was received.
    """
    archive = archive or ArchiveAsItWas(
        Inputs(spark, source, _OPTIONAL_INPUTS).read("weather_responses")
    )
    weather_fetcher = RunWeatherFetcher(archive, chunk_days, date_chunks)
    ingestion = Ingestion.open(
        spark, source, target, weather_fetcher, location, new_table
    )
    ingestion.run_waiting()
    return ingestion.sales()


def ingest_resume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    chunk_days: int = CHUNK_DAYS,
    location: Location = Location(),
) -> DataFrame:
    """Resume from the run ledger in `source`, ingest only unfinished uploads, and return the sales table.

    Any run that is neither SUCCESS nor FAILED is treated as interrupted and reprocessed in full.
    """
    weather_fetcher = archive and RunWeatherFetcher(archive, chunk_days)
    ingestion = Ingestion.open(
        spark, source, target, weather_fetcher, location, new_table=False
    )
    ingestion.run_waiting(ingestion.inputs.read("job_runs"))
    return ingestion.sales()


def ingest_run_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archive: Archive | None = None,
    new_table: bool = False,
) -> DataFrame:
    """Ingest pending uploads and return each upload's status, metrics and log from the ledger."""
    out = Warehouse(spark, target)
    ingest_enrich(spark, source, out.path, archive=archive, new_table=new_table)
    metrics = (
        extract_log_metric(col("log"), _LOG_METRIC_LABELS[name]).alias(name)
        for name in ("rows_upserted", "weather_days", "holiday_days", "event_days")
    )
    runs = out.ledger().read().filter(col("upload_id").isNotNull())
    return runs.select(
        "upload_id", "job_id", "status", "ready_for_prediction", *metrics, "log"
    )


def upload_admission(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Queue a run for each new CSV file in the landing folder, and return the accepted files with their runs."""
    inputs = Inputs(spark, source, _OPTIONAL_INPUTS)
    out = Warehouse(spark, target)
    ledger = out.ledger()
    receipts = land_uploads(inputs, out)
    accepted, rejected = _split_by_csv_extension(receipts)
    quarantine_rejected_uploads(rejected, out)
    ledger.record(_with_runs(accepted, ledger).filter("is_new"))
    return _with_runs(accepted, ledger).select(
        "upload_id",
        "job_id",
        "shop_id",
        "file_name",
        "started_by",
        "kind",
        "status",
        "started_at",
        "ready_for_prediction",
        "size_bytes",
    )
