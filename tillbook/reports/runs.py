"""Job run monitoring reports: outcomes, durations, errors and runs that need attention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    substr,
    substring_index,
    trim,
    when,
)

from tillbook.functions.dates import MICROS_PER_SECOND, micros_between, to_utc_ntz
from tillbook.operators.relational import exact_median
from tillbook.operators.runs import (
    ERROR_PREFIX,
    FAILED,
    SUCCESS,
    TIME_LIMIT_SECONDS,
    is_ready_for_prediction,
    is_finished,
    explode_log_lines,
)
from tillbook.plans.runs import load_current_runs
from tillbook.session import checkpoint_df
from tillbook.sources.inputs import Inputs

__all__ = [
    "run_health_daily",
    "stalled_runs",
    "run_failure_causes",
    "run_weather_shortfall",
]


def run_health_daily(
    spark: SparkSession, source: str, *, limit_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Summarise run outcomes, durations and time limit overruns by UTC start date and kind."""
    group_keys = ["run_day", "kind"]
    status = col("status")
    elapsed = micros_between(col("started_at"), col("finished_at"))
    runs = checkpoint_df(
        load_current_runs(Inputs(spark, source)).select(
            to_utc_ntz(col("started_at")).cast("date").alias("run_day"),
            "kind",
            "status",
            when(is_finished() & (elapsed >= 0), elapsed).alias("micros"),
        )
    )
    counts = runs.groupBy(group_keys).agg(
        count("*").alias("runs"),
        count_if(status == SUCCESS).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(~is_finished()).alias("unfinished"),
        (F.max("micros") / MICROS_PER_SECOND).alias("max_seconds"),
        count_if(col("micros") > limit_seconds * MICROS_PER_SECOND).alias("over_limit"),
    )
    medians = exact_median(runs, group_keys, "micros", bucket_width=MICROS_PER_SECOND)
    median_seconds = (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    return counts.join(medians, group_keys, "left").select(
        *group_keys,
        "runs",
        "succeeded",
        "failed",
        "unfinished",
        median_seconds,
        "max_seconds",
        "over_limit",
    )


def stalled_runs(
    spark: SparkSession, source: str, *, limit_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Find unfinished runs that have exceeded the time limit, with the upload to retry if available.

    Age is measured against the latest timestamp in the ledger and its events, so the report is
    reproducible.
    """
    inputs = Inputs(spark, source)
    run_times = inputs.read("job_runs").select(
        greatest("started_at", "finished_at").alias("event_time")
    )
    as_of = (
        run_times.unionByName(inputs.read("run_events").select("event_time"))
        .agg(F.max("event_time"))
        .scalar()
    )
    unfinished = (
        load_current_runs(inputs)
        .filter(~is_finished())
        .withColumn("micros", micros_between(col("started_at"), as_of))
    )
    uploads = (
        inputs.read("uploads")
        .groupBy("job_id")
        .agg(F.min("upload_id").alias("upload_id"))
    )
    age_seconds = expr(f"micros div {MICROS_PER_SECOND}").alias("age_seconds")
    return (
        unfinished.filter(col("micros") > limit_seconds * MICROS_PER_SECOND)
        .join(uploads, "job_id", "left")
        .select("job_id", "shop_id", "status", "started_at", age_seconds, "upload_id")
    )


def run_failure_causes(spark: SparkSession, source: str) -> DataFrame:
    """Count logged errors, affected runs, affected shops and recovered runs by error cause."""
    inputs = Inputs(spark, source)
    line = col("line")
    cause = lower(
        trim(substring_index(substr(line, lit(len(ERROR_PREFIX) + 1)), ":", 1))
    )
    errors_per_run = (
        explode_log_lines(*inputs.read_runs_and_events())
        .filter(line.startswith(ERROR_PREFIX))
        .groupBy("job_id", cause.alias("cause"))
        .agg(count("*").alias("errors"))
    )
    return (
        errors_per_run.join(load_current_runs(inputs), "job_id")
        .groupBy("cause")
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("runs"),
            count_distinct("shop_id").alias("shop_count"),
            count_if(col("status") == SUCCESS).alias("recovered_runs"),
        )
    )


def run_weather_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Find runs marked ready for prediction that are missing weather data for some sale days."""
    inputs = Inputs(spark, source)
    line = col("line")

    def get_latest_count(prefix: str) -> Column:
        return max_by(
            substring_index(line, " ", -1).cast("int"),
            when(line.startswith(prefix), col("place")),
        )

    day_counts = (
        explode_log_lines(*inputs.read_runs_and_events())
        .filter(line.rlike(r"\A(?:sale|weather) days: \d{1,9}\z"))
        .groupBy("job_id")
        .agg(
            get_latest_count("sale").alias("sale_days"),
            get_latest_count("weather").alias("weather_days"),
        )
        .withColumn("missing_days", col("sale_days") - col("weather_days"))
    )
    ready_runs = (
        load_current_runs(inputs)
        .filter(is_ready_for_prediction())
        .select("job_id", "shop_id")
    )
    return ready_runs.join(day_counts.filter(col("missing_days") > 0), "job_id")
