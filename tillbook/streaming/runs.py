"""Streaming job that updates the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.runs import is_ready_for_prediction
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig, run_stream

__all__ = ["stream_run_status"]


def stream_run_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Apply worker events to the ledger as they arrive, and return the run states for the status console."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    initial_runs = inputs.read("job_runs")
    events = inputs.stream("run_events", pace.files_per_batch)
    run_stream(
        events,
        lambda batch_df: warehouse.ledger(initial_runs).apply(batch_df),
        warehouse.checkpoint("stream_run_status"),
        pace,
    )
    runs = (
        warehouse.ledger(initial_runs)
        .read()
        .withColumn("gate_open", is_ready_for_prediction())
    )
    return runs.select(
        "job_id",
        "status",
        "started_at",
        "finished_at",
        "ready_for_prediction",
        "log",
        "gate_open",
    )
