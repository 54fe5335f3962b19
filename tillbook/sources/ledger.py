"""Persistent ledger of job runs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
    when,
)

from tillbook.operators.relational import conform_to_schema, join_lookup
from tillbook.operators.runs import apply_events
from tillbook.schemas import JOB_RUNS, RUN_EVENTS, Schema, to_ddl
from tillbook.sources.tables import Table

# Each row is either a run state entry or an ingested worker `event`.
_ENTRY_SCHEMA: Schema = JOB_RUNS | {
    "upload_id": "bigint",
    "will_retry": "boolean",
    "from_events": "boolean",
    "event": f"struct<{to_ddl(RUN_EVENTS)}>",
    "entry_no": "int",
}
_STEPS_PER_WRITE = 2


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per run. Within a `job_id`, entries with an upload supersede those without one."""
    latest_first = Window.partitionBy("job_id", "upload_id").orderBy(desc("entry_no"))
    is_superseded = isnull("upload_id") & (
        count("upload_id").over(Window.partitionBy("job_id")) > 0
    )
    return (
        entries.withColumn("_taken_over", is_superseded)
        .filter("NOT _taken_over")
        .withColumn("_age", rank().over(latest_first))
        .filter("_age = 1")
        .drop("_age", "_taken_over")
    )


def _filter_by_runs(df: DataFrame, among: DataFrame | None) -> DataFrame:
    return (
        df
        if among is None
        else join_lookup(df, among.select("job_id").distinct(), "job_id", "left_semi")
    )


class Ledger:
    """Append-only log of run changes, where a run's latest entry is its current state.

    A status change writes only the affected runs. Uploads that share a `job_id` are separate
    runs. Reads return the `initial` runs until the first write, which persists them as entry 0.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._table = Table(spark, path, _ENTRY_SCHEMA)
        self._initial = initial

    def history(self) -> DataFrame:
        """Return all run state entries. `entry_no` gives their order within a run."""
        return self._rows().filter(isnull("event")).drop("event")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current state of each run, optionally filtered to the `job_id` values in `among`."""
        return _get_latest_entries(_filter_by_runs(self.history(), among))

    def record(self, runs: DataFrame, then: DataFrame | None = None) -> None:
        """Append the run states in `runs`, followed by those in `then`, in a single write."""
        self._append(
            self._numbered(step, df)
            for step, df in enumerate([runs, then])
            if df is not None
        )

    def apply(self, events: DataFrame) -> None:
        """Apply worker events exactly once. The result does not depend on batching or arrival order.

        A late event belongs in the middle of a run's log, so the affected runs are rebuilt from the
        state last written by `record`.
        """
        new_events = self._not_taken_in(events)
        updated_runs = apply_events(
            *self.replay(new_events, among=new_events)
        ).withColumn("from_events", lit(True))
        event_rows = new_events.select("job_id", struct(*RUN_EVENTS).alias("event"))
        self._append([self._numbered(0, event_rows), self._numbered(0, updated_runs)])

    def replay(
        self, events: DataFrame, among: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the states last written by `record` and the events to replay: those ingested since, plus `events`.

        Events ingested before that write are final. Neither they nor late events in the same sequence
        range can change the status or readiness again.
        """
        base_states = _get_latest_entries(
            _filter_by_runs(self.history().filter(isnull("from_events")), among)
        )
        if self._table.version == 0:
            return base_states, events

        base_entry_numbers = base_states.groupBy("job_id").agg(
            F.max("entry_no").alias("recorded_no")
        )
        ingested_events = join_lookup(self._taken_in(), base_entry_numbers, "job_id")
        is_finalized = col("entry_no") < col("recorded_no")
        finalized_seqs = (
            ingested_events.filter(is_finalized)
            .groupBy("job_id")
            .agg(F.max("seq").alias("settled_seq"))
        )
        replay_events = (
            ingested_events.filter(~is_finalized)
            .select(*RUN_EVENTS)
            .unionByName(self._not_taken_in(events))
        )
        is_newer = isnull("settled_seq") | (col("seq") > col("settled_seq"))
        masked_columns = {
            name: when(is_newer, col(name)) for name in ("status", "ready")
        }
        return base_states, join_lookup(
            replay_events, finalized_seqs, "job_id", "left"
        ).withColumns(masked_columns).select(*RUN_EVENTS)

    def compact(self) -> None:
        """Drop obsolete entries, keeping each run's latest state, its base state for replay, and all events."""
        base_states = _get_latest_entries(self.history().filter(isnull("from_events")))
        retained_dfs = [
            base_states,
            self.read().filter("from_events"),
            self._rows().filter(isnotnull("event")),
        ]
        self._table.replace(
            reduce(
                DataFrame.unionByName,
                (conform_to_schema(df, _ENTRY_SCHEMA) for df in retained_dfs),
            ).hint("rebalance")
        )

    def _rows(self) -> DataFrame:
        if self._table.version == 0 and self._initial is not None:
            return conform_to_schema(
                self._initial.withColumn("entry_no", lit(0)), _ENTRY_SCHEMA
            )
        return self._table.read()

    def _taken_in(self) -> DataFrame:
        return self._rows().filter(isnotnull("event")).select("event.*", "entry_no")

    def _not_taken_in(self, events: DataFrame) -> DataFrame:
        return (
            events.join(self._taken_in(), ["job_id", "seq"], "left_anti")
            if self._table.version
            else events
        )

    def _numbered(self, step: int, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.withColumn(
                "entry_no", lit(self._table.version * _STEPS_PER_WRITE + step + 1)
            ),
            _ENTRY_SCHEMA,
        )

    def _append(self, dfs: Iterable[DataFrame]) -> None:
        df = reduce(DataFrame.unionByName, dfs)
        self._table.append(df if self._table.version else self._rows().unionByName(df))
