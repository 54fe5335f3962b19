"""Streaming jobs that compute running daily totals and demand spike alerts from till lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from tillbook.operators.merge import get_shop_days
from tillbook.operators.relational import create_empty_df
from tillbook.operators.tills import (
    HISTORY_WEEKS,
    get_valid_lines,
    aggregate_daily_totals,
    prepare_till_lines,
    detect_demand_spikes,
    get_skipped_lines,
)
from tillbook.plans.tills import SKIPPED_LINES
from tillbook.schemas import DAY, SALES, SALES_KEY, Schema
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig, run_stream

__all__ = ["stream_till_totals", "stream_demand_alerts"]

_KEY_SCHEMA: Schema = {name: SALES[name] for name in SALES_KEY}
_LINES_SCHEMA = _KEY_SCHEMA | {"line_id": "bigint", "quantity": "int"}
_TOTALS_SCHEMA = _KEY_SCHEMA | {"quantity": "bigint", "line_count": "bigint"}
_ALERTS_SCHEMA = _KEY_SCHEMA | {
    "quantity": "bigint",
    "expected": "double",
    "history_days": "int",
}


def _maintain_derived_table(
    name: str,
    schema: Schema,
    transform: Callable[[DataFrame], DataFrame],
    inputs: Inputs,
    warehouse: Warehouse,
    pace: TriggerConfig,
) -> DataFrame:
    """Incrementally maintain the table `name` by applying `transform` to the daily totals of all lines received.

    Lines are stored in `<name>_lines`. The shop days affected by a micro-batch are recomputed from
    that table and fully overwritten, which also removes stale result rows.
    """
    size_bytes = inputs.size("till_lines")
    lines_table = warehouse.monthly_table(
        f"{name}_lines", _LINES_SCHEMA, None, size_bytes
    )
    result_table = warehouse.monthly_table(name, schema, SALES_KEY, size_bytes)

    def process_batch(batch_df: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            prepared_lines = scratch.keep(
                prepare_till_lines(batch_df, inputs.read("shops"))
            )
            warehouse.set_aside(
                SKIPPED_LINES, get_skipped_lines(prepared_lines), "line_id"
            )
            affected_days = get_shop_days(
                lines_table.append(get_valid_lines(prepared_lines))
            )
            totals = scratch.keep(
                aggregate_daily_totals(lines_table.read_days(affected_days).distinct())
            )
            result_table.replace_days(affected_days, transform(totals))

    run_stream(
        inputs.stream("till_lines", pace.files_per_batch),
        process_batch,
        warehouse.checkpoint(name),
        pace,
    )
    return result_table.read()


def stream_till_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return running daily totals per product from a stream of till lines."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    return _maintain_derived_table(
        "running_totals", _TOTALS_SCHEMA, lambda totals: totals, inputs, warehouse, pace
    )


def stream_demand_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return a table of alerts for products selling well above their weekday baseline."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)

    def compute_alerts(totals: DataFrame) -> DataFrame:
        # Read only the sales history in this micro-batch's lookback window.
        lookback_start = date_sub(F.min(DAY), 7 * HISTORY_WEEKS)
        start_date, end_date = totals.agg(
            lookback_start.cast("string"), F.max(DAY).cast("string")
        ).first()
        return detect_demand_spikes(
            totals,
            (
                inputs.read_sales_between(start_date, end_date)
                if start_date
                else create_empty_df(spark, SALES)
            ),
        )

    return _maintain_derived_table(
        "demand_alerts", _ALERTS_SCHEMA, compute_alerts, inputs, warehouse, pace
    )
