"""Fetch weather per run, so that re-uploading a file repairs missing or incorrect weather for its days."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from tillbook.operators.payloads import USABLE
from tillbook.operators.requests import (
    CHUNK_DAYS,
    fewest_ranges,
    with_request_parameters,
)
from tillbook.operators.shops import Location
from tillbook.operators.weather import aggregate_responses_by_day
from tillbook.schemas import DAY, SHOP_DAY, WEATHER
from tillbook.sources.archive import Archive
from tillbook.sources.folder import Scratch
from tillbook.sources.warehouse import Warehouse

SKIPPED_CHUNKS = "skipped_weather_chunks"

# Unexpected outcomes that fail a run. Rejected requests and responses with no data are expected and do not.
_ERRORS = ["no_reply", "bad_json", "malformed"]
_CHUNK = ["upload_id", "start_date", "end_date"]


class RunWeather(NamedTuple):
    """Weather per `upload_id` and shop day, and the `error` for each run whose fetch failed."""

    days: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class RunWeatherFetcher:
    """Fetches weather from `archive`, using `plan` to split each run's days into ranges of at most `chunk_days`."""

    archive: Archive
    chunk_days: int = CHUNK_DAYS
    plan: Callable[[DataFrame, int, list[str]], DataFrame] = fewest_ranges

    def fetch(
        self,
        days: DataFrame,
        shops: DataFrame,
        location: Location,
        out: Warehouse,
        scratch: Scratch,
    ) -> RunWeather:
        """Fetch weather for `days` (`upload_id`, `received_at` and shop day), and quarantine unusable chunks."""
        request_days = days.withColumnRenamed("received_at", "asked_at")
        chunks = self.plan(
            request_days, self.chunk_days, ["upload_id", "asked_at"]
        ).select(*_CHUNK, "shop_id", "asked_at")
        # Materialize the responses first so that a downstream failure does not repeat any requests.
        responses = scratch.keep(
            self.archive.answer(with_request_parameters(chunks, shops, location))
        )
        outcome = when(isnull("fetch_id"), "not_recorded").otherwise(col("outcome"))
        parsed = scratch.keep(
            aggregate_responses_by_day(responses, [*_CHUNK, "error_text"]).withColumn(
                "outcome", outcome
            )
        )

        unusable = parsed.filter(col("outcome") != USABLE)
        out.set_aside(
            SKIPPED_CHUNKS,
            unusable.select(*_CHUNK, "shop_id", "fetch_id", "outcome", "error_text"),
            _CHUNK,
        )
        error = concat_ws(
            ": ", lit("the weather request failed"), "outcome", "error_text"
        )
        in_requested_range = col(DAY).between(col("start_date"), col("end_date"))
        return RunWeather(
            parsed.filter(in_requested_range).select("upload_id", *SHOP_DAY, *WEATHER),
            unusable.filter(col("outcome").isin(_ERRORS))
            .groupBy("upload_id")
            .agg(F.min(error).alias("error")),
        )
