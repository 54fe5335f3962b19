"""Run state management: initial state, transitions from worker events, and log parsing."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    isnotnull,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)

from tillbook.functions.dates import iso_instant

INGEST_KIND = "INGEST_ENRICH"
QUEUED = "QUEUED"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
ERROR_PREFIX = "ERROR: "
TIME_LIMIT_SECONDS = 1200


def is_finished() -> Column:
    """Return whether a run has a terminal status. Anything other than SUCCESS or FAILED counts as unfinished."""
    return col("status").isin(SUCCESS, FAILED)


def is_ready_for_prediction() -> Column:
    """Return whether a run's data can be used for prediction; never null."""
    return ((col("status") == SUCCESS) & col("ready_for_prediction")).eqNullSafe(True)


def append_to_log(text: Column) -> Column:
    """Append `text` and a trailing newline to the run's log."""
    return concat(coalesce("log", lit("")), text, lit("\n"))


def extract_log_metric(log: Column, label: str) -> Column:
    """Extract the number from the last log line matching `<label>: <digits>`, or null if there is none."""
    matches = regexp_extract_all(log, lit(rf"(?dm)^{label}: (\d+)$"))
    return try_element_at(matches, lit(-1)).try_cast("bigint")


def queued_run_columns() -> dict[str, Column]:
    """Return the initial column values for a new run, queued at the time its upload was received."""
    return {
        "kind": lit(INGEST_KIND),
        "status": lit(QUEUED),
        "started_at": col("received_at"),
        "finished_at": lit(None).cast("timestamp"),
        "log": lit(""),
        "ready_for_prediction": lit(False),
        "will_retry": lit(False),
    }


def mark_started(runs: DataFrame, message: Column) -> DataFrame:
    """Mark runs as started now. On a retry, earlier error lines are relabeled so they no longer count as errors."""
    retry_log = regexp_replace("log", f"(?dm)^{ERROR_PREFIX}", "retried after ")
    return runs.withColumn(
        "log", when(col("will_retry"), retry_log).otherwise(col("log"))
    ).withColumns(
        {
            "status": lit(RUNNING),
            "started_at": lit(datetime.now(UTC)),
            "ready_for_prediction": lit(False),
            "will_retry": lit(False),
            "log": append_to_log(message),
        }
    )


def mark_finished(
    runs: DataFrame, error: Column, summary: Column | None = None
) -> DataFrame:
    """Mark runs as finished now: FAILED if `error` is set, otherwise SUCCESS and ready, with `summary` logged."""
    return runs.withColumns(
        {
            "status": when(error.isNull(), SUCCESS).otherwise(FAILED),
            "finished_at": current_timestamp(),
            "ready_for_prediction": error.isNull(),
            "log": append_to_log(
                when(error.isNull(), summary).otherwise(
                    concat(lit(ERROR_PREFIX), error)
                )
            ),
        }
    )


def _event_update_rules() -> dict[str, tuple[Column, str]]:
    """Map each run field to its update condition and the event column that supplies its value."""
    status = col("status")
    return {
        "status": (status.isin(RUNNING, SUCCESS, FAILED), "status"),
        "started_at": (status == RUNNING, "event_time"),
        "finished_at": (is_finished(), "event_time"),
        "ready_for_prediction": (col("ready").isNotNull(), "ready"),
    }


def apply_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events to their runs in `seq` order.

    Each field takes the last value set and messages are collected as a set, so events need no
    deduplication. A run's messages are read only if the caller selects `log`.
    """
    rules = _event_update_rules()
    updates = events.groupBy("job_id").agg(
        *(
            max_by(source, when(cond, col("seq"))).alias(f"_{name}")
            for name, (cond, source) in rules.items()
        ),
        sort_array(
            collect_set(when(isnotnull("message"), struct("seq", "message")))
        ).alias("_messages"),
    )
    fields = {name: coalesce(f"_{name}", name) for name in rules}
    new_lines = array_join("_messages.message", "\n")
    log = when(array_size("_messages") > 0, append_to_log(new_lines)).otherwise(
        col("log")
    )
    return (
        runs.join(updates, "job_id", "left")
        .withColumns(fields | {"log": log})
        .select(runs.columns)
    )


def explode_log_lines(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Explode stored logs and event messages to one row per line, with the `place` struct as the sort key.

    Full logs are never concatenated, so a run with many messages stays distributed across tasks. Lines
    for runs missing from `runs` are left for the caller's join to drop.
    """
    messages = (
        events.filter(col("message").isNotNull())
        .select("job_id", "seq", "message")
        .distinct()
    )

    # If a stored log has no trailing newline, the run's first message continues its last line.
    partial_lines = runs.select(
        "job_id", substring_index("log", "\n", -1).alias("open_end")
    ).filter("open_end != ''")
    continuations = (
        messages.join(partial_lines, "job_id")
        .groupBy("job_id", "open_end")
        .agg(F.min("seq").alias("seq"))
    )
    partial_line = coalesce("open_end", lit(""))

    stored_logs = runs.join(continuations.drop("seq"), "job_id", "left").select(
        "job_id",
        lit(None).cast("bigint").alias("seq"),
        left("log", length("log") - length(partial_line)).alias("text"),
    )
    new_logs = messages.join(continuations, ["job_id", "seq"], "left").select(
        "job_id", "seq", concat(partial_line, "message").alias("text")
    )
    lines = stored_logs.unionByName(new_logs).select(
        "job_id", "seq", posexplode(split("text", "\n")).alias("no", "line")
    )
    return lines.select("job_id", struct("seq", "no").alias("place"), "line")


def lookup_run_statuses(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Look up each request's run by `job_id`, adding `run_found` and the run's status, with ISO timestamp strings."""
    return requests.join(runs.withColumn("_found", lit(True)), "job_id", "left").select(
        *requests.columns,
        col("_found").isNotNull().alias("run_found"),
        "status",
        "ready_for_prediction",
        iso_instant(col("started_at")).alias("started_at"),
        iso_instant(col("finished_at")).alias("finished_at"),
        "log",
    )
