"""Helpers for running streaming queries with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    If `poll_seconds` is set, the stream polls indefinitely. Otherwise it processes the available input and stops.
    """

    files_per_batch: int = 1000
    poll_seconds: float | None = None


@contextmanager
def running(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, pace: TriggerConfig
) -> Iterator[StreamingQuery]:
    """Start or resume a checkpointed query that calls `handler` on each micro-batch, and stop it on exit."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: handler(batch_df)
    ).option("checkpointLocation", checkpoint)
    if pace.poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{pace.poll_seconds} seconds").start()
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    pace: TriggerConfig,
    fed_by: StreamingQuery | None = None,
) -> None:
    """Run a stream to termination. It starts after the upstream query `fed_by` ends or, if polling, stops with it."""
    if fed_by and pace.poll_seconds is None:
        fed_by.awaitTermination()
        fed_by = None
    with running(stream, handler, checkpoint, pace) as query:
        queries = [query, fed_by] if fed_by else [query]
        while not any(q.awaitTermination(1) for q in queries):
            pass
