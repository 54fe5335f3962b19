"""Jobs that update the run ledger and query the status of individual runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.operators.runs import (
    FAILED,
    apply_events,
    is_ready_for_prediction,
    lookup_run_statuses,
)
from tillbook.schemas import JOB_RUNS
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["run_ledger_update", "run_status", "run_status_lookup", "prediction_gate"]


class RunNotFoundError(LookupError):
    """Raised when the ledger has no run with the requested ID."""


def load_current_runs(inputs: Inputs) -> DataFrame:
    """Load runs from the input ledger and apply pending events."""
    return apply_events(*inputs.read_runs_and_events())


def run_status(spark: SparkSession, source: str, *, job_id: str) -> dict:
    """Return a run's status, readiness, timestamps and log. Raise `RunNotFoundError` for an unknown ID."""
    run = Inputs(spark, source).read("job_runs").filter(col("job_id") == job_id)
    status_row = (
        lookup_run_statuses(run.select("job_id"), run).drop("run_found").first()
    )
    if status_row is None:
        raise RunNotFoundError(f"unknown run: {job_id}")
    return status_row.asDict()


def run_ledger_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply workers' status, readiness and log events to the stored ledger, and return it.

    Events are applied in `seq` order because of clock skew between workers. Reruns never apply an event twice.
    """
    inputs = Inputs(spark, source)
    ledger = Warehouse(spark, target).ledger(inputs.read("job_runs"))
    ledger.apply(inputs.read("run_events"))
    return ledger.read().select(*JOB_RUNS)


def run_status_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up each upload's run in the stored ledger, flagging uploads with no matching run."""
    inputs = Inputs(spark, source)
    return lookup_run_statuses(
        inputs.read("uploads").select("upload_id", "job_id"), inputs.read("job_runs")
    )


def prediction_gate(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each run's data is ready for prediction, as a `gate` of open, failed or waiting."""
    gate_status = (
        when(is_ready_for_prediction(), "open")
        .when(col("status") == FAILED, "failed")
        .otherwise("waiting")
    )
    runs = load_current_runs(Inputs(spark, source))
    return runs.select(
        "job_id", "shop_id", "status", "ready_for_prediction", gate_status.alias("gate")
    )
